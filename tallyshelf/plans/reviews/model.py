"""Classify reviews as negative from their text, so that unrated complaints are also detected."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.text import is_blank
from tallyshelf.functions.times import timestamp_ntz_literal
from tallyshelf.operators.classifier import TokenClassifier, evaluate_holdout
from tallyshelf.plans.common import REPORT_DAY
from tallyshelf.plans.reviews.reports import MAX_NEGATIVE_RATING, get_latest_versions
from tallyshelf.plans.reviews.wording import terms
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import new_edition, write_metrics, write_table
from tallyshelf.sources.tables import read_table


def negative_review_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: date = REPORT_DAY - timedelta(days=7),
    max_rating: int = MAX_NEGATIVE_RATING,
) -> DataFrame:
    """Predict the probability that each review created on or after ``score_from`` is negative.

    The model is trained on the text of earlier rated reviews. It is published with the scores
    and with holdout metrics computed on the scored reviews that have a rating.
    """
    reviews = get_latest_versions(
        read_table(spark, data_dir, "reviews"), "created_at", "rating", "text"
    )
    reviews = checkpoint(
        reviews.filter(~is_blank("text")).select(
            "review_id",
            (F.col("created_at") >= timestamp_ntz_literal(score_from)).alias("is_new"),
            (F.col("rating") <= max_rating).alias("negative"),
            F.array_distinct(terms("text")).alias("terms"),
        )
    )
    training_set = reviews.filter("NOT is_new AND negative IS NOT NULL")
    scoring_set = reviews.filter("is_new").drop("is_new")

    with new_edition(
        spark, output_folder(spark, out_dir, "negative_review_model")
    ) as version_dir:
        classifier = TokenClassifier.fit(
            training_set, "terms", "negative", f"{version_dir}/model"
        )
        scores = write_table(
            classifier.score(scoring_set, "terms"), f"{version_dir}/scores"
        )
        write_metrics(spark, version_dir, evaluate_holdout(scores, "negative"))
    return scores
