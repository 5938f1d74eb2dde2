"""Queries that train a model, save it to `output`, and return results from the saved model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.functions.dates import shift_timestamp
from cotally.models.biases import BiasModel
from cotally.models.classifier import CorpusClassifier, split_by_arrival_time
from cotally.models.conversion import ConversionModel, build_conversion_examples
from cotally.models.embeddings import WordVectors
from cotally.models.factors import ChoiceFactorModel, RatingFactorModel
from cotally.models.segments import SegmentModel
from cotally.models.topics import TopicModel
from cotally.operators.evaluation import hold_out_latest_items
from cotally.operators.ratings import aggregate_rating_pairs
from cotally.plans.joins import total
from cotally.plans.scratch import materialize, new_scratch_path
from cotally.queries.inputs import (
    count_content_words,
    load_rating_pairs,
    read_masked_lines,
)
from cotally.sources.tables import read_table


def rating_bias_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate item and user rating biases, each adjusted for the other.

    Returns `side` (`user` or `item`), the `id` as a string, `n_pairs` and the `bias` relative to
    the global mean.
    """
    pairs = aggregate_rating_pairs(read_table(spark, data_dir, "ratings"))
    return BiasModel.fit(pairs).save(output or new_scratch_path(spark)).biases


def factor_rating_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out each user's latest rating and predict it with a matrix factorisation model.

    Returns `user_id`, `item_id`, `actual` and `prediction`, for users with at least five items.
    """
    training, holdout = hold_out_latest_items(read_table(spark, data_dir, "ratings"))
    model = RatingFactorModel.fit(training).save(output or new_scratch_path(spark))
    return model.predict(holdout.withColumnRenamed("score", "actual"))


def implicit_factor_top_n(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten items per user from implicit feedback, holding out each user's latest item.

    Returns `user_id`, `rank` and `item_id`. Rating scores are ignored.
    """
    training, _ = hold_out_latest_items(read_table(spark, data_dir, "ratings"))
    return (
        ChoiceFactorModel.fit(training)
        .save(output or new_scratch_path(spark))
        .top_items()
    )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments based on the items they rated.

    Returns `user_id`, `n_items` and a `segment` from 0 to 7.
    """
    pairs = load_rating_pairs(spark, data_dir)
    return SegmentModel.fit(pairs).save(output or new_scratch_path(spark)).assign(pairs)


def corpus_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the corpus of each line from the last two weeks, training on the earlier lines.

    Returns `line_id`, the actual `corpus` and the `predicted` corpus, based on the text alone.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    training, holdout = split_by_arrival_time(lines, timedelta(days=14))
    model = CorpusClassifier.fit(training).save(output or new_scratch_path(spark))
    return model.predict(holdout).select("line_id", "corpus", "predicted")


def file_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ten-topic model and return each file's topic distribution with each topic's top words.

    Returns `file_name`, `topic`, `share` and `top_words`. The shares of a file sum to 1.
    """
    postings = materialize(count_content_words(spark, data_dir, "file_name"))
    return (
        TopicModel.fit(postings)
        .save(output or new_scratch_path(spark))
        .described_mixtures()
    )


def word_embedding_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word embeddings and find the ten nearest neighbours of each frequent word.

    Returns `word`, `rank`, `neighbour` and the cosine `similarity` of their vectors.
    """
    model = WordVectors.fit(read_masked_lines(spark, data_dir)).save(
        output or new_scratch_path(spark)
    )
    return model.neighbours()


def conversion_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the conversion probability of each candidate requested in the last two weeks.

    Returns `request_id`, `item_id`, `converted` (rated within an hour) and the `probability` from a
    model trained on earlier requests. The probability is null if there are no earlier requests.
    """
    requests = read_table(spark, data_dir, "score_requests")
    examples = build_conversion_examples(
        requests, read_table(spark, data_dir, "ratings")
    )
    is_recent = shift_timestamp("requested_at", timedelta(days=14)) > total(
        examples, F.max("requested_at")
    )
    model = ConversionModel.fit(examples.filter(~is_recent)).save(
        output or new_scratch_path(spark)
    )
    return model.predict(examples.filter(is_recent)).drop("requested_at", "features")
