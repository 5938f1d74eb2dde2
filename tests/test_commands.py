"""CLI tests for the file-based jobs. The malformed records are synthetic."""

from pathlib import Path

import pytest

from cotally.cli import main
from cotally.plans import tiles
from cotally.plans.scratch import get_checkpoint_folder
from cotally.sources import files
from tests.support import rows, read_output_lines

RATINGS = """1,101,5.0
1,102,3.0
2,101,2.0
2,102,2.5
2,103,4.0
3,104,1.5
4,101,3.5
10,103,1.0
10,20,4.5
"""
SCORES = {
    "1": ["103,8.0", "104,0.0", "20,0.0"],
    "10": ["101,1.0", "102,1.0", "104,0.0"],
    "2": ["104,0.0", "20,4.0"],
    "3": ["101,0.0", "102,0.0", "103,0.0", "20,0.0"],
    "4": ["102,7.0", "103,3.5", "104,0.0", "20,0.0"],
}
SCORE_LINES = [
    f"{user}\t{entry}" for user, entries in SCORES.items() for entry in entries
]


@pytest.fixture
def put(spark, tmp_path):
    def write_file(name: str, content: str) -> Path:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        return path

    return write_file


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "results" / "out"


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("options", "one_file"), [([], False), (["--single-file"], True)]
)
def test_word_count_reads_directory(put, out, configure, options, one_file):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    put("text/first.txt", "Hello World Bye World")
    input_dir = put("text/second.txt", "Hello Hadoop Goodbye Hadoop").parent
    assert run("word-count", input_dir, out, *options) == 0
    assert read_output_lines(out) == [
        "Bye\t1",
        "Goodbye\t1",
        "Hadoop\t2",
        "Hello\t2",
        "World\t2",
    ]
    assert (len(list(out.glob("part-*"))) == 1) == one_file


@pytest.mark.parametrize(
    ("listed", "expected"), [("the\n\nthe", "The\t1\ncat\t2\n"), ("the\nThe\ncat", "")]
)
def test_word_count_filters_stop_words_and_uses_fixed_filename(
    put, out, listed, expected
):
    text = put("text.txt", "the cat The cat")
    stop_list = put("stop.txt", listed)
    assert (
        run(
            "word-count",
            text,
            out,
            "--single-file",
            "--stop-list",
            f"{stop_list}.missing",
        )
        == 1
    )
    assert run("word-count", text, out, "--single-file", "--stop-list", stop_list) == 0
    assert (out / "part-r-00000").read_text() == expected


def test_existing_output_is_rejected_and_not_overwritten(put, out, capsys):
    existing_file = put("results/out/precious.txt", "keep me")
    assert run("word-count", put("text.txt", "a b"), out) == 1
    assert "already exists" in capsys.readouterr().err
    assert list(out.iterdir()) == [existing_file]


def test_top_common_words(put, out):
    a = put("a.txt", "the cat The cat sat it. dog dog dog")
    b = put("b.txt", "the The cat cat cat it. dog dog bird")
    assert run("top-common-words", a, b, put("stop.txt", "the\nit\n"), out) == 0
    assert read_output_lines(out) == ["2\tcat", "2\tdog", "1\tThe", "1\tit."]
    assert len(list(out.glob("part-*"))) == 1


@pytest.mark.parametrize("missing", range(3))
def test_top_common_words_fails_on_any_unreadable_input(put, out, tmp_path, missing):
    inputs = [put(name, "x") for name in ("a.txt", "b.txt", "stop.txt")]
    inputs[missing] = tmp_path / "missing.txt"
    assert run("top-common-words", *inputs, out) == 1
    assert not out.exists()


def test_join_counts_reads_count_corpora_output(put, out, tmp_path):
    put("corpora/corpus=a/1.txt", "the cat cat The")
    put("corpora/corpus=b/1.txt", "cat the dog")
    assert run("count-corpora", tmp_path / "corpora", put("stop.txt", "the"), out) == 0
    assert read_output_lines(out / "corpus=a") == ["The\t1", "cat\t2"]
    assert (
        run("join-counts", out / "corpus=a", out / "corpus=b", tmp_path / "common") == 0
    )
    assert read_output_lines(tmp_path / "common") == ["cat\t1"]


@pytest.mark.parametrize("limit", ["MAX_TILE_OUTPUT", "MAX_STRIPE_CELLS"])
def test_recommend_preserves_sort_order_across_tiles(
    put, out, configure, monkeypatch, limit
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(tiles, limit, 7)
    assert run("recommend", put("ratings.csv", RATINGS), out) == 0
    assert read_output_lines(out) == SCORE_LINES
    assert len(list(out.glob("part-*"))) > 1


def test_recommend_related_only_excludes_unrelated_items(put, out):
    source = put("ratings.csv", RATINGS)
    assert run("recommend", source, out, "--related-only", "--single-file") == 0
    assert read_output_lines(out) == [
        line for line in SCORE_LINES if not line.endswith(",0.0")
    ]


def test_strict_mode_reports_malformed_record(put, out, capsys):
    assert (
        run("recommend", put("ratings.csv", f"{RATINGS}5,7,n/a"), out, "--strict") == 1
    )
    assert "5,7,n/a" in capsys.readouterr().err
    assert not out.exists()


def test_baskets_are_sorted_and_preserve_duplicates(spark, put, out):
    assert run("baskets", put("ratings.csv", "1,20,3 01,104,2 1,20,1 1,20,3"), out) == 0
    entries = [("104", 2.0), ("20", 1.0), ("20", 3.0), ("20", 3.0)]
    assert rows(spark.read.parquet(str(out))) == [(1, 4, entries)]


def test_baskets_in_blocks_count_duplicates(spark, put, out):
    assert (
        run("baskets", put("ratings.csv", "1,20,3 01,104,2 1,20,3"), out, "--in-blocks")
        == 0
    )
    assert rows(spark.read.parquet(str(out))) == [
        (1, 1, [("104", 2.0, 1), ("20", 3.0, 2)])
    ]


def test_negative_rating_does_not_produce_negative_zero(put, out, caplog):
    assert run("recommend", put("ratings.csv", "1,a,-2 2,b,1 broken"), out) == 0
    assert read_output_lines(out) == ["1\tb,0.0", "2\ta,0.0"]
    assert "1 malformed records" in caplog.text


def test_dense_matrix_has_explicit_zeros(spark, put, out):
    assert run("dense-matrix", put("ratings.csv", RATINGS), out) == 0
    items = ["20", "101", "102", "103", "104"]
    cells = {(a, b): count for a, b, count in spark.read.parquet(str(out)).collect()}
    assert len(cells) == 25
    assert [[cells[a, b] for b in items] for a in items] == [
        [0, 0, 0, 1, 0],
        [0, 0, 2, 1, 0],
        [0, 2, 0, 1, 0],
        [1, 1, 1, 0, 0],
        [0, 0, 0, 0, 0],
    ]


def test_saved_matrix_is_read_and_reused_only_when_complete(spark, put, out, tmp_path):
    ratings = [
        (1, "a", 1.0),
        (1, "b", 1.0),
        (2, "a", 1.0),
        (2, "b", 1.0),
        (2, "c", 1.0),
    ]
    ratings_path = tmp_path / "log"
    matrix_path = tmp_path / "matrix"
    spark.createDataFrame(ratings, ["user_id", "item_id", "score"]).write.parquet(
        str(ratings_path)
    )
    put("matrix/half-written/part-00000.parquet", "cut short")
    new_user_path = put("new.csv", "9,a,3 9,unknown,5")

    assert run("recommend-from-matrix", matrix_path, new_user_path, out) == 1
    assert run("save-matrix", ratings_path, matrix_path) == 0
    assert run("save-matrix", tmp_path / "not read again", matrix_path) == 0
    assert run("recommend-from-matrix", matrix_path, new_user_path, out) == 0
    assert rows(spark.read.parquet(str(out))) == [(9, 1, "b", 6.0), (9, 2, "c", 3.0)]


def test_lists_and_runs_built_in_queries(spark, small_tables, out, capsys):
    assert run("list-queries") == 0
    assert "top_k_common_words" in capsys.readouterr().out
    assert run("list-queries", "word_count") == 0
    assert "Returns `word` and `cnt`" in capsys.readouterr().out
    assert run("query", "no_such_query", small_tables) == 1
    assert run("query", "top_k_common_words", small_tables, "--batch", "x") == 1
    assert run("query", "top_k_common_words", small_tables, "--result", out) == 0
    assert spark.read.parquet(str(out)).count() == 20
