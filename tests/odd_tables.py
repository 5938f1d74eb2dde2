"""Small input tables covering edge cases. All text, IDs and corrupt records are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotally.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
NAN, INFINITY = float("nan"), float("inf")

# The two "k" variants (U+FF4B and U+1D424) sort in opposite orders in UTF-8 and UTF-16.
WORDS = [
    "cat",
    "Cat",
    "cat.",
    "«cat»",
    "dog",
    "it",
    "It",
    "it's",
    "--",
    '"q"',
    "\\",
    "a,b",
    "é",
]
WORDS += ["é", "p\xa0q", "x\x0by", "l m", "n\x85", "ｋ", "𝐤", "w" * 3000]
STOP_WORDS = ["the", "the", "it", "it's", "\\", "", None, " dog", "a\tb", "zz"]
ITEMS = [
    "7",
    "07",
    "7.0",
    "7 ",
    "",
    "K7",
    "k7",
    "a-b",
    "a:b;",
    "ｋ1",
    "𝐤1",
    "104",
    "20",
    "3",
    "41",
]
SCORES = [-1.0, 0.0, 0.5, 2.0, 3.0, 3.25, 4.0, 4.5, 5.0, 10.0]
GUEST_USER_ID = 2


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append the given rows to an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".unfinished"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(part_path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build skewed input tables: one word, file, user and order each cover about a third."""
    rng = random.Random(7)
    ratings = _make_ratings(rng)
    return {
        "corpus_lines": _add_row_ids(_make_corpus_lines(rng)),
        "stop_words": list(enumerate(STOP_WORDS)),
        "count_lines": _add_row_ids(_make_count_lines(rng)),
        "rating_lines": _add_row_ids(_make_rating_lines(rng)),
        "ratings": ratings,
        "rating_changes": _make_changes(rng),
        "score_requests": _make_requests(rng, ratings),
        "documents": _add_row_ids(
            [
                (_make_text(rng, 40), rng.choice(["s1", "s1", "s2", "S2", "", None]))
                for _ in range(30)
            ]
            + [(None, "s1"), (None, "mute"), ("cat alone", "tiny")]
        ),
        "orders": [
            (key, rng.choice([None, 1, 1, 1, 1, *range(2, 10)])) for key in range(40)
        ],
        "lineitem": [
            (rng.choice([3, rng.randrange(45), rng.randrange(45)]), product, quantity)
            for _ in range(300)
            for product in [rng.choice([None, *range(70)])]
            for quantity in [rng.choice([None, NAN, *SCORES])]
        ],
        "benchmark": list(
            enumerate([None, "", "unknown", *(_make_text(rng, 6) for _ in range(8))])
        ),
    }


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**40 + index, *row) for index, row in enumerate(rows)]


def _make_text(rng: random.Random, word_limit: int, *extra_words: str) -> str:
    words = rng.choices(
        [*WORDS, *["the"] * 10, *extra_words], k=rng.randrange(word_limit)
    )
    return "".join(
        word + rng.choice([" ", " ", "  ", "\t", "\f", "\r", "\n"]) for word in words
    )


def _make_corpus_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(300):
        corpus = rng.choice(["a", "a", "b", "01", "x y/z"])
        event_time = (
            START
            + rng.choice([0, 1, 6, 7, 8, 13, 28, 35]) * DAY
            + rng.randrange(24) * HOUR
        )
        arrival_time = event_time + rng.choice([-1, 0, 0, 0, 2, 50]) * HOUR
        file_path = f"{corpus}/{rng.choice([0, 0, 0, 0, 1, 2])}.txt"
        text = _make_text(rng, 12, *[f"only-{corpus}"] * 4)
        lines.append(
            (
                corpus,
                file_path,
                text,
                rng.choice([event_time] * 15 + [None]),
                arrival_time,
            )
        )
    late_cutoff = START + DAY + HOUR
    pre_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    return lines + [
        ("a", "a/0.txt", "punctual " * 30, START, late_cutoff),
        ("a", "a/0.txt", "tardy " * 30, START, late_cutoff + TICK),
        ("a", "a/long.txt", " ".join(rng.choices(WORDS[:8], k=3000)), START, START),
        ("b", "b/old.txt", "cat before the epoch", pre_epoch, pre_epoch),
        ("b", "b/blank.txt", None, None, START - 9 * DAY),
        ("b", "b/blank.txt", " \t", START, START),
        ("b", "b/blank.txt", "", START, START),
    ]


def _make_count_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [f"{rng.choice(WORDS)}\t{rng.randrange(-3, 30)}" for _ in range(60)]
    edge_cases = [
        None,
        "",
        "word\tcount",
        "cat 3",
        "\t4",
        "cat \t2",
        "cat\t",
        "cat\t1\t1",
        "cat\t 1",
    ]
    edge_cases += ["cat\t1.0", "dog\t+007", "dog\t5\r", "two\t1\nlines\t2", "dog\t٣"]
    edge_cases += ["big\t5000000000", f"huge\t{2**63}", f"tiny\t{-(2**63) - 1}"]
    return [
        *((rng.choice("abc"), "counts.tsv", text) for text in valid_lines),
        *(
            (corpus, f"{corpus}/odd.tsv", text)
            for text in edge_cases
            for corpus in "ab"
        ),
        *(("c", "c/edge.tsv", f"edge\t{count}") for count in (2**63 - 1, 5, -10)),
    ]


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    def make_record() -> str:
        user = rng.choice(
            ["1", "01", "+1", "1", "10", "-3", "5000000000", *map(str, range(2, 9))]
        )
        return f"{user},{rng.choice(ITEMS)},{rng.choice(SCORES)}"

    valid_lines = [
        " ".join(make_record() for _ in range(rng.choice([1, 1, 3]))) for _ in range(50)
    ]
    edge_cases = [None, "", " \t", "user,item,score", "1,7", "1;7;2", '"1","7","2"']
    edge_cases += [",7,2", "1,,2", ",,"]
    edge_cases += [
        "1,7,",
        "1,7,NaN",
        "1,7,1e999",
        "1,7,2d",
        "1,7,2\xa0",
        "1,7,2\x85",
        f"{2**63},7,2",
    ]
    edge_cases += [
        "1.0,7,2",
        "3,7,4.,web,x",
        "3,20,-.5\r",
        "4,3,2e1\f4,41,+3.50e+00",
        "99,lonely,-0",
    ]
    lines = [
        (f"export-{rng.randrange(3)}.csv", text) for text in valid_lines + edge_cases
    ]
    return [*lines, ("empty.csv", None)]


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(450):
        user = rng.choice([GUEST_USER_ID] * 15 + [None, -4, 2**40, *range(3, 33)])
        event_time = (
            START + rng.choice([0, 1, 15, 30]) * DAY + rng.randrange(40) * 10 * MINUTE
        )
        score = rng.choice([*SCORES * 4, None, NAN, INFINITY, -INFINITY])
        arrival_time = event_time + rng.choice([0, 0, 1, 90]) * HOUR
        item = rng.choice([*ITEMS, *ITEMS[:4] * 2, None])
        rows.append(
            (user, item, score, rng.choice([event_time] * 20 + [None]), arrival_time)
        )
    chain_rows = [
        (100 + i, f"link-{i + offset}", 3.0, START, START)
        for i in range(6)
        for offset in (0, 1)
    ]
    session_gap_times = [START, START + 30 * MINUTE, START + 60 * MINUTE + TICK]
    isolated_rows = [
        (200, "lonely", 1.0, timestamp, START) for timestamp in session_gap_times
    ]
    zero_variance_rows = [
        (user, item, 4.0, START, START) for user in range(300, 305) for item in "xy"
    ]
    return (
        rows
        + rows[:20]
        + chain_rows
        + isolated_rows
        + zero_variance_rows
        + [(400, "7", -1.0, START, START)]
    )


def _make_changes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            change_id,
            rng.choice([GUEST_USER_ID] * 4 + [None, 999, *range(3, 10)]),
            rng.choice([*ITEMS[:8], "brand-new", None]),
            rng.choice([*SCORES, None, NAN]),
            rng.random() < 0.3,
            START + 40 * DAY + rng.randrange(3) * HOUR,
        )
        for change_id in range(120)
    ]
    return rows + rows[:10] + [(500, 102, "link-3", None, True, START)]


def _make_requests(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    rows = []
    for request_id, (user, item, _, event_time, arrival_time) in enumerate(
        ratings[:70]
    ):
        candidates = [
            item,
            *rng.choices([*ITEMS, "link-1", "unknown", None], k=rng.randrange(7)),
        ]
        lead_time = rng.choice([-TICK, timedelta(0), 25 * MINUTE, HOUR, HOUR + TICK])
        rows.append(
            (request_id, user, candidates, (event_time or arrival_time) - lead_time)
        )
    unknown_user_rows = [
        (100, 777, ["unknown", "20", "7"], START),
        (101, None, ["3", "7"], START),
    ]
    no_candidate_rows = [
        (102, 5, None, START),
        (103, 5, [], START),
        (104, 5, [None], START),
    ]
    return (
        rows
        + rows[:5]
        + unknown_user_rows
        + no_candidate_rows
        + [(105, 400, ["20", "unknown"], START)]
    )
