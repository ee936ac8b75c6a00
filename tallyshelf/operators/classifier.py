"""A binary classifier for rows whose features are an array of distinct tokens.

This is naive Bayes in weight-of-evidence form: each token adds its learned weight to the log-odds
of the base rate. Training is deterministic and takes a single aggregation instead of multiple
passes, and the model is a table of counts that an analyst can inspect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.joins import lookup

# Scores are rounded to this many decimals to bound the rows collected during evaluation.
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class TokenClassifier:
    """A naive Bayes classifier over tokens.

    ``counts`` has ``positives`` and ``negatives`` per ``token``. The null token holds the totals.
    """

    counts: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, tokens_col: str, label_col: str, path: str
    ) -> "TokenClassifier":
        """Train on the boolean ``label_col`` and save the model to a new directory at ``path``."""
        exploded = df.select(
            label_col, F.explode(F.array_append(tokens_col, None)).alias("token")
        )
        counts = exploded.groupBy("token").agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        counts.write.parquet(path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenClassifier":
        return cls(
            spark.read.schema(
                "token string, positives bigint, negatives bigint"
            ).parquet(path)
        )

    def score(
        self, df: DataFrame, tokens_col: str, smoothing: float = 30.0
    ) -> DataFrame:
        """Replace ``tokens_col`` with ``score``, the predicted probability of a positive label.

        The remaining columns must uniquely identify each row. ``smoothing`` is a pseudocount at
        the base rate, so rare tokens have little weight and unseen tokens have none.
        """
        _, positives, negatives = self.counts.filter("token IS NULL").first() or (
            None,
            0,
            0,
        )
        prior = (positives + 1) / (positives + negatives + 2)
        evidence = F.log(
            (F.col("positives") / prior + smoothing)
            / (F.col("negatives") / (1 - prior) + smoothing)
        )
        # Cast to decimal so the sum does not depend on row order.
        weights = self.counts.select(
            "token", evidence.cast("decimal(8,6)").alias("evidence")
        )
        joined = lookup(
            df.withColumn("token", F.explode_outer(tokens_col)), weights, ["token"]
        )
        odds_against = (1 - prior) / prior * F.exp(-F.zeroifnull(F.sum("evidence")))
        return joined.groupBy(*df.drop(tokens_col).columns).agg(
            (1 / (1 + odds_against)).alias("score")
        )


def evaluate_holdout(scores: DataFrame, label_col: str) -> dict[str, float | None]:
    """Return the class counts and ROC AUC of a scored holdout set."""
    buckets = scores.groupBy(F.round("score", _SCORE_DECIMALS))
    buckets = buckets.agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
    positives = negatives = u_statistic = 0
    for _, bucket_positives, bucket_negatives in sorted(buckets.collect()):
        u_statistic += bucket_positives * (negatives + bucket_negatives / 2)
        positives = positives + bucket_positives
        negatives = negatives + bucket_negatives
    auc = u_statistic / (positives * negatives) if positives and negatives else None
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
