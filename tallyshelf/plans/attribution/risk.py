"""Predict fraud risk for new devices ahead of late-arriving fraud reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.times import parse_time, seconds_between
from tallyshelf.operators.classifier import TokenClassifier, evaluate_holdout
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.plans.attribution.feeds import (
    DELIVERY_ORDER,
    DEVICE,
    get_conversions,
    get_fraud_devices,
)
from tallyshelf.plans.common import REPORT_DAY
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import new_edition, write_metrics, write_table
from tallyshelf.sources.tables import read_table

_FEATURE_COLUMNS = (
    "media_source",
    "af_siteid",
    "os_version",
    "attributed_touch_type",
    "country_code",
)
_TIME_COLUMNS = ("attributed_touch_time", "install_time_dt")


def fraud_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: date = REPORT_DAY - timedelta(days=3),
) -> DataFrame:
    """Train on data delivered before ``score_from`` and score devices first seen on or after it.

    Features come from each device's first conversion only. The model, scores and holdout metrics
    (evaluated against all fraud reports received so far) are published together.
    """
    feeds = read_table(spark, data_dir, "attribution_rows")
    conversions = get_conversions(feeds).select(
        DEVICE, *DELIVERY_ORDER, *_FEATURE_COLUMNS, *_TIME_COLUMNS
    )
    reports = get_fraud_devices(feeds).withColumnRenamed(
        "first_reported", "reported_on"
    )
    devices = first_per_key(conversions, [DEVICE], DELIVERY_ORDER).join(
        reports, DEVICE, "left"
    )
    first_seen = F.col("feed_date").alias("first_seen")
    features = device_features().alias("traits")
    devices = checkpoint(devices.select(DEVICE, first_seen, "reported_on", features))

    is_holdout = F.col("first_seen") >= score_from
    reported_on = F.col("reported_on")
    fraud_label = F.coalesce(reported_on < score_from, F.lit(False))
    train_df = devices.filter(~is_holdout).withColumn("fraud", fraud_label)
    holdout_df = (
        devices.filter(is_holdout)
        .withColumn("reported", reported_on.isNotNull())
        .drop("reported_on")
    )

    with new_edition(
        spark, output_folder(spark, out_dir, "fraud_risk_model")
    ) as version_dir:
        classifier = TokenClassifier.fit(
            train_df, "traits", "fraud", f"{version_dir}/model"
        )
        scores = write_table(
            classifier.score(holdout_df, "traits"), f"{version_dir}/scores"
        )
        write_metrics(spark, version_dir, evaluate_holdout(scores, "reported"))
    return scores


def device_features() -> Column:
    """Build ``name=value`` tokens from the categorical features and log2-bucketed install delay."""
    install_delay = seconds_between(*map(parse_time, _TIME_COLUMNS))
    delay_bucket = F.floor(F.log2(F.abs(install_delay) + 1)) * F.sign(install_delay)
    features = {name: F.col(name) for name in _FEATURE_COLUMNS} | {
        "wait": delay_bucket.cast("int").cast("string")
    }
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )
