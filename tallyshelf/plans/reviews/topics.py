"""Complaint topic extraction from negative reviews, without a predefined lexicon.

Complaint terms are inferred from the ratings: they occur in negative reviews significantly more
often than expected by chance. A clause containing such a term is a complaint. Its topic is the
non-complaint term with the highest document frequency, which is nearly always the clause's subject.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import LISTING_KEY
from tallyshelf.plans.reviews.reports import MAX_NEGATIVE_RATING, get_latest_versions
from tallyshelf.plans.reviews.wording import split_clauses, terms
from tallyshelf.session import checkpoint
from tallyshelf.sources.tables import read_table

# A complaint term must at least double the odds of a negative review, measured at the lower
# confidence bound: the log odds ratio minus this many standard errors.
_MIN_ODDS_RATIO = 2.0
_STANDARD_ERRORS = 1.0


def review_complaint_topics(
    spark: SparkSession, data_dir: str, *, max_rating: int = MAX_NEGATIVE_RATING
) -> DataFrame:
    """Return each brand's complaint topics with their negative review counts and top complaints.

    A review is counted once per topic it mentions, or under a null topic if it has none. ``share``
    is the fraction of the brand's negative reviews. ``top_complaint`` is the topic's most frequent
    complaint term, and ``example_review_id`` identifies a review that contains it.
    """
    reviews = get_latest_versions(
        read_table(spark, data_dir, "reviews"), *LISTING_KEY, "rating", "text"
    )
    reviews = checkpoint(
        reviews.filter("rating IS NOT NULL").select(
            "review_id",
            *LISTING_KEY,
            "rating",
            (F.col("rating") <= max_rating).alias("negative"),
            F.transform(split_clauses("text"), terms).alias("clauses"),
        )
    )
    negative = reviews.filter("negative")
    brands = get_listings(read_table(spark, data_dir, "products"), "brand")
    with_brand = checkpoint(lookup(negative.drop("clauses"), brands, LISTING_KEY))

    complaints = with_brand.join(
        _extract_complaints(negative, _build_vocabulary(reviews)), "review_id", "left"
    )
    complaint_stats = complaints.groupBy("brand", "topic", "complaint").agg(
        F.count("*").alias("mentions"),
        F.sum("rating").alias("stars"),
        F.min("review_id").alias("example_review_id"),
    )
    topics = last_per_key(
        complaint_stats,
        ["brand", "topic"],
        ["mentions", "complaint"],
        reviews=F.sum("mentions"),
        mean_rating=F.sum("stars") / F.sum("mentions"),
    )
    topics = lookup(
        topics, with_brand.groupBy("brand").count(), ["brand"], nulls_match=True
    )
    return topics.selectExpr(
        "brand",
        "topic",
        "reviews",
        "reviews / count AS share",
        "mean_rating",
        "complaint AS top_complaint",
        "example_review_id",
    )


def _build_vocabulary(reviews: DataFrame) -> DataFrame:
    """Return each term's document frequency and, for complaint terms, its ``severity``."""
    review_terms = reviews.select(
        "negative", F.explode(F.array_distinct(F.flatten("clauses"))).alias("term")
    )
    counts = checkpoint(
        review_terms.groupBy("term").agg(
            F.count("*").alias("uses"), F.count_if("negative").alias("bad")
        )
    )
    total_negative, total_positive = (
        counts.selectExpr("sum(bad)", "sum(uses - bad)").fillna(0).first()
    )

    negative = F.col("bad") + 0.5
    positive = F.col("uses") - F.col("bad") + 0.5
    log_odds_ratio = F.log(negative / positive) - math.log(
        (total_negative + 0.5) / (total_positive + 0.5)
    )
    lower_bound = log_odds_ratio - _STANDARD_ERRORS * F.sqrt(
        1 / negative + 1 / positive
    )
    severity = F.when(lower_bound >= math.log(_MIN_ODDS_RATIO), lower_bound)
    return counts.select("term", "uses", severity.alias("severity"))


def _extract_complaints(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the most severe ``complaint`` for each review and topic."""
    tokens = reviews.selectExpr(
        "review_id", "posexplode(clauses) AS (clause_no, clause)"
    )
    tokens = tokens.selectExpr("review_id", "clause_no", "explode(clause) AS term")
    tokens = lookup(tokens, vocabulary, ["term"])
    severity = F.col("severity")
    by_clause = tokens.groupBy("review_id", "clause_no").agg(
        F.max(F.when(severity.isNotNull(), F.struct(severity, "term"))).alias(
            "complaint"
        ),
        F.max(F.when(severity.isNull(), F.struct("uses", "term"))).alias("subject"),
    )
    topic = F.coalesce("subject.term", "complaint.term").alias("topic")
    by_topic = by_clause.filter("complaint IS NOT NULL").groupBy("review_id", topic)
    return by_topic.agg(F.max("complaint")["term"].alias("complaint"))
