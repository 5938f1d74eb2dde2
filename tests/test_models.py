"""Validate trained models against exact solutions, holdout data and synthetic patterns."""

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from cotally.models import embeddings
from cotally.models.biases import BiasModel
from cotally.models.conversion import build_conversion_examples
from cotally.models.factors import RatingFactorModel, factorize
from cotally.models.segments import SegmentModel
from cotally.models.topics import TopicModel
from cotally.plans import joins
from cotally.queries import learning
from cotally.queries.inputs_sql import OFFERS_CTES, RATINGS_CTES, WORDS_CTES
from cotally.queries.recommendations_sql import HIDDEN_PAIRS
from cotally.sources.tables import read_table
from tests.odd_tables import START, write_table
from tests.support import fetch, load_rating_matrix, rows


def fetch_holdout_pairs(data_dir: str) -> list[tuple]:
    return sorted(fetch(f"WITH {RATINGS_CTES}, {HIDDEN_PAIRS} FROM hidden", data_dir))


def build_training_matrix(data_dir: str):
    """Like `load_rating_matrix`, but return a mask of the training pairs instead of counts."""
    users, items, scores, counts = load_rating_matrix(data_dir)
    for user, item, _ in fetch_holdout_pairs(data_dir):
        counts[users[user], items[item]] = 0
    return users, items, scores, counts > 0


def test_biases_match_closed_form_solution(spark, tables, tmp_path):
    users, items, scores, counts = load_rating_matrix(tables)
    rated_mask = np.sign(counts)
    mean = scores.sum() / rated_mask.sum()
    residuals = (scores - mean) * rated_mask
    system = np.block(
        [
            [np.diag(rated_mask.sum(1) + 5), rated_mask],
            [rated_mask.T, np.diag(rated_mask.sum(0) + 5)],
        ]
    )
    optimum = np.linalg.solve(
        system, np.concatenate([residuals.sum(1), residuals.sum(0)])
    )
    keys = [
        *(("user", str(user)) for user in users),
        *(("item", item) for item in items),
    ]

    model_path = str(tmp_path / "model")
    actual = {
        row[:2]: row[2:]
        for row in learning.rating_bias_model(spark, tables, model_path).collect()
    }
    assert len(actual) == len(keys)
    assert [actual[key][0] for key in keys] == list(system.diagonal() - 5)
    assert [actual[key][1] for key in keys] == pytest.approx(optimum, abs=0.01)

    cold_start_df = spark.createDataFrame(
        [(2, "never rated")], "user_id long, item_id string"
    )
    predicted = (
        BiasModel.load(spark, model_path).predict(cold_start_df).first().prediction
    )
    assert predicted == pytest.approx(mean + actual["user", "2"][1])


def test_factor_model_beats_item_mean_baseline_on_holdout(spark, medium_tables):
    _, items, scores, train_mask = build_training_matrix(medium_tables)
    sums = (scores * train_mask).sum(axis=0)
    counts = train_mask.sum(axis=0)
    means = np.where(
        counts > 0, sums / np.maximum(counts, 1), sums.sum() / counts.sum()
    )
    predictions = rows(learning.factor_rating_prediction(spark, medium_tables))
    assert [row[:3] for row in predictions] == fetch_holdout_pairs(medium_tables)
    error = np.linalg.norm(
        [actual - predicted for *_, actual, predicted in predictions]
    )
    baseline = np.linalg.norm(
        [actual - means[items[item]] for _, item, actual, _ in predictions]
    )
    assert error <= 0.85 * baseline


def test_saved_factor_model_does_not_leak_holdout_pairs(spark, tmp_path):
    train_rows = [
        (user, f"i{item}", 3.0, None, START) for user in range(3) for item in range(4)
    ]
    write_table(
        tmp_path,
        "ratings",
        train_rows + [(user, "z", 99.0, None, START) for user in range(3)],
    )
    model_path = str(tmp_path / "model")
    actual = rows(learning.factor_rating_prediction(spark, str(tmp_path), model_path))
    assert actual == [(user, "z", 99.0, pytest.approx(3.0)) for user in range(3)]
    assert (
        RatingFactorModel.load(spark, model_path)
        .items.filter("item_id = 'z'")
        .isEmpty()
    )


def test_factor_top_n_beats_popularity_hit_rate(spark, medium_tables):
    users, items, _, train_mask = build_training_matrix(medium_tables)
    recommended = set(
        rows(learning.implicit_factor_top_n(spark, medium_tables).drop("rank"))
    )
    popular = np.argsort(
        np.where(train_mask, 1, -train_mask.sum(axis=0)), kind="stable"
    )[:, :10]
    holdout = fetch_holdout_pairs(medium_tables)
    baseline = sum(items[item] in popular[users[user]] for user, item, _ in holdout)
    assert (
        sum((user, item) in recommended for user, item, _ in holdout) >= 1.5 * baseline
    )


def test_factor_top_n_is_filled_with_unrated_training_items(spark, odd_tables):
    users, items, _, train_mask = build_training_matrix(odd_tables)
    eligible_mask = train_mask.any(axis=0) & ~train_mask
    ranks = defaultdict(list)
    for user, rank, item in rows(learning.implicit_factor_top_n(spark, odd_tables)):
        assert eligible_mask[users[user], items[item]]
        ranks[user].append(rank)
    for user, user_idx in users.items():
        assert ranks[user] == list(range(1, 11))[: eligible_mask[user_idx].sum()]


def test_segments_converge_and_reduce_within_cluster_variance(spark, medium_tables):
    users, _, _, counts = load_rating_matrix(medium_tables)
    item_counts = np.count_nonzero(counts, axis=1)
    vectors = np.sign(counts) / np.sqrt(item_counts)[:, None]
    actual = rows(learning.user_segments(spark, medium_tables))
    assert [row[:2] for row in actual] == list(zip(users, item_counts, strict=True))
    labels = np.array([row[2] for row in actual])
    assert set(labels) == set(range(8))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(8)])
    nearest = ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    baseline_sse = ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert ((vectors - centroids[labels]) ** 2).sum() <= 0.92 * baseline_sse


def test_fewer_users_than_segments(spark, tmp_path):
    write_table(
        tmp_path, "ratings", [(1, "", 1.0, None, START), (2, "", 1.0, None, START)]
    )
    assert rows(learning.user_segments(spark, str(tmp_path))) == [(1, 1, 0), (2, 1, 0)]


def test_classifier_accuracy_is_comparable_to_naive_bayes(spark, tables):
    is_recent = "arrived_at > max(arrived_at) OVER () - INTERVAL 14 DAYS"
    query = (
        f"WITH {WORDS_CTES} SELECT {is_recent}, line_id, corpus, words FROM line_words"
    )
    lines = fetch(query, tables)
    priors, counts = Counter(), defaultdict(Counter)
    for _, _, corpus, words in (line for line in lines if not line[0]):
        priors[corpus] += 1
        counts[corpus].update(words)
    vocabulary = set().union(*counts.values())
    totals = {corpus: counts[corpus].total() + len(vocabulary) for corpus in priors}

    def predict_corpus(words: list[str]) -> str:
        def score_corpus(corpus: str) -> float:
            smoothed = (
                counts[corpus][word] + 1 for word in words if word in vocabulary
            )
            return log(priors[corpus]) + sum(
                log(count / totals[corpus]) for count in smoothed
            )

        return max(priors, key=score_corpus)

    holdout = sorted(line[1:] for line in lines if line[0])
    predictions = rows(learning.corpus_classifier(spark, tables))
    assert [row[:2] for row in predictions] == [line[:2] for line in holdout]
    assert {predicted for *_, predicted in predictions} <= priors.keys()
    baseline = np.mean(
        [predict_corpus(words) == corpus for _, corpus, words in holdout]
    )
    assert (
        np.mean([corpus == predicted for _, corpus, predicted in predictions])
        >= baseline - 0.03
    )


@pytest.fixture(scope="module")
def themed_tables(spark, tmp_path_factory) -> str:
    """Write a corpus with one theme per file, used as the prefix of its name and its words."""
    data_dir = tmp_path_factory.mktemp("themed")
    rng = random.Random(5)
    lines = [(-1, "a", "only-stop-words", "the the", None, START)]
    for line_id in range(1800):
        theme = "pqr"[line_id % 3]
        text = " the ".join(f"{theme}{rng.randrange(20)}" for _ in range(8))
        lines.append((line_id, "a", f"{theme}-{line_id % 90}", text, None, START))
    write_table(data_dir, "corpus_lines", [*lines, (-2, "a", "p-0", None, None, START)])
    write_table(data_dir, "stop_words", [(1, "the"), (2, None)])
    return str(data_dir)


def test_dominant_topic_matches_file_theme(spark, themed_tables):
    mixtures = defaultdict(list)
    for file_name, _, share, top_words in learning.file_topics(
        spark, themed_tables
    ).collect():
        mixtures[file_name].append((share, top_words))
    assert len(mixtures) == 90
    for file_name, mixture in mixtures.items():
        assert sum(share for share, _ in mixture) == pytest.approx(1)
        assert {word[0] for word in max(mixture)[1]} == {file_name[0]}


def test_nearest_neighbours_match_word_theme(spark, themed_tables):
    actual = rows(learning.word_embedding_neighbours(spark, themed_tables))
    assert len(actual) == 60 * 10
    for word, _, neighbour, similarity in actual:
        assert (
            neighbour != word and neighbour[0] == word[0] and 0 < similarity < 1 + 1e-6
        )


def test_segment_model_finds_segments_in_long_tail_items(spark):
    # Three users share 140,000 items; the rest form pairs that each share three exclusive items.
    common_df = spark.range(420_000).selectExpr(
        "id % 3 AS user_id", "id DIV 3 AS item_id"
    )
    rare_df = spark.range(42).selectExpr(
        "10 + id DIV 3", "-1 - 3 * (id DIV 6) - id % 3"
    )
    model = SegmentModel.fit(pairs_df := common_df.union(rare_df))
    members = defaultdict(list)
    for user, _, segment in rows(model.assign(pairs_df)):
        members[segment].append(user)
    assert sorted(members.values()) == [
        [0, 1, 2],
        *([n, n + 1] for n in range(10, 24, 2)),
    ]
    assert model.centres.count() == 140_021


def test_topic_model_finds_topic_in_long_tail_words(spark):
    # 12,000 words appear in three files each; two more files share 30 exclusive words.
    common_df = spark.range(36_000).selectExpr(
        "string(3 * (id DIV 6000) + id % 3) AS file_name",
        "string(id DIV 3) AS word",
        "1L AS cnt",
    )
    rare_df = spark.range(60).selectExpr(
        "concat('tail', id % 2)", "concat('rare', id DIV 2)", "50L"
    )
    model = TopicModel.fit(common_df.union(rare_df))
    assert model.words.count() == 12_030
    tail_mixture = model.described_mixtures().filter("file_name = 'tail0'").collect()
    assert (
        sum(row.share for row in tail_mixture if row.top_words[0].startswith("rare"))
        > 0.9
    )


def test_rare_words_keep_embeddings_in_large_corpus(spark):
    common_df = spark.range(150_000).selectExpr(
        "array(string(id % 7), string(7 + id % 7)) AS words"
    )
    rare_df = spark.range(10).selectExpr(
        "array(concat('rare', id % 2), concat('context', id DIV 2))"
    )
    model = embeddings.WordVectors.fit(common_df.union(rare_df))
    nearest_df = (
        model.neighbours(1).filter("word LIKE 'rare%'").select("word", "neighbour")
    )
    assert rows(nearest_df) == [("rare0", "rare1"), ("rare1", "rare0")]


def test_blockwise_neighbour_search_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_WORDS", 256)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.4, (2000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.argsort(-vectors @ vectors.T)[:, 1:11]
    vector_rows = [(str(idx), vector) for idx, vector in enumerate(vectors.tolist())]
    model = embeddings.WordVectors(
        spark.createDataFrame(vector_rows, ["word", "factors"])
    )
    actual = rows(model.neighbours().selectExpr("int(word)", "int(neighbour)"))
    assert (
        sum(neighbour in expected[word] for word, neighbour in actual)
        >= 0.9 * expected.size
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_neighbours_and_tie_breaks_are_exact_across_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(embeddings, "BLOCK_WORDS", 32)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Use unclustered unit vectors whose dot products have no rounding error and often tie.
    vectors = np.random.default_rng(0).choice([-0.25, 0.25], (400, 16))
    vector_rows = [
        (f"{idx:03d}", vector) for idx, vector in enumerate(vectors.tolist())
    ]
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    expected = [
        (f"{word:03d}", rank, f"{neighbour:03d}", scores[neighbour])
        for word, scores in enumerate(similarities)
        for rank, neighbour in enumerate(
            np.argsort(-scores, kind="stable")[:10], start=1
        )
    ]
    vectors_df = spark.createDataFrame(vector_rows, ["word", "factors"])
    assert rows(embeddings.WordVectors(vectors_df).neighbours()) == expected
    for n_words in (0, 1, 3):
        small_model = embeddings.WordVectors(
            vectors_df.filter(f"int(word) < {n_words}")
        )
        assert small_model.neighbours().count() == n_words * (n_words - 1)


def test_factors_are_independent_of_partitioning(spark, configure):
    matrix_df = spark.range(600).selectExpr(
        "id % 101 + 5000000000 AS a", "id % 13 AS b", "sin(id)"
    )
    results = []
    for n_partitions in (1, 7):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        _, column_factors_df = factorize(
            matrix_df.repartition(n_partitions), rank=3, steps=2, damping=0.1
        )
        results.append([factors for _, factors in rows(column_factors_df)])
    np.testing.assert_allclose(*results, atol=1e-9)


def test_conversion_model_beats_base_rate_log_loss(spark, large_tables):
    query = f"""
        WITH {RATINGS_CTES}, {OFFERS_CTES}
        SELECT requested_at > max(requested_at) OVER () - INTERVAL 14 DAYS, request_id, item_id,
               EXISTS (FROM usable u WHERE (u.user_id, u.item_id) = (o.user_id, o.item_id)
                       AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR)
        FROM offers o WHERE user_id IS NOT NULL"""
    examples = fetch(query, large_tables)
    predictions = rows(learning.conversion_model_job(spark, large_tables))
    assert [row[:3] for row in predictions] == sorted(
        row[1:] for row in examples if row[0]
    )

    converted, probs = np.array([row[2:] for row in predictions]).T
    base_rate = np.mean([row[-1] for row in examples if not row[0]])
    loss, baseline = (
        -np.log(np.where(converted, p, 1 - p)).mean() for p in (probs, base_rate)
    )
    assert loss <= 0.92 * baseline


def test_conversion_features_are_point_in_time_correct(spark, small_tables):
    requests_df, ratings_df = (
        read_table(spark, small_tables, n) for n in ("score_requests", "ratings")
    )
    (cutoff,) = sorted(requests_df.select("requested_at").collect())[
        requests_df.count() // 2
    ]
    full_df = build_conversion_examples(requests_df, ratings_df)
    as_of_df = build_conversion_examples(
        requests_df.filter(requests_df.requested_at <= cutoff),
        ratings_df.filter(ratings_df.arrived_at <= cutoff),
    )
    filtered_dfs = (df.filter(df.requested_at <= cutoff) for df in (full_df, as_of_df))
    features = ([row[3] for row in rows(df)] for df in filtered_dfs)
    np.testing.assert_allclose(*features, atol=1e-12)
