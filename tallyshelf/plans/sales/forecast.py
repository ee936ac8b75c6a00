"""Seven-day demand forecast per item, improving on the sales velocity used for stock cover."""

import math
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.plans.common import REPORT_DAY
from tallyshelf.plans.sales.orders import daily_units
from tallyshelf.plans.stock.cover import VELOCITY_DAYS
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import new_edition, write_metrics, write_table
from tallyshelf.sources.tables import read_table

HORIZON_DAYS = 7

# A weekday's typical volume is its median over this many weeks, which is robust to one-off spikes.
_BASELINE_WEEKS = 5


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = REPORT_DAY - timedelta(days=HORIZON_DAYS - 1),
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast each item's ordered units for the week from ``first_day`` and write error metrics.

    The forecast is the weekday's typical volume times the item's share of ordered units,
    exponentially weighted with a half-life of ``half_life_days``. It uses only orders before
    ``first_day``. ``actual`` is the observed demand, and ``baseline`` is the plain sales velocity.
    """
    lines = read_table(spark, data_dir, "order_lines").filter("qty IS NOT NULL")
    age = F.date_diff(F.lit(first_day), "order_date")
    daily = checkpoint(daily_units(lines).withColumn("age", age))
    predictions = _forecast_next_week(
        daily.filter("age > 0"), decay=0.5 ** (1 / half_life_days)
    )
    forecast = predictions.join(
        daily.filter("age <= 0"), ["item_code", "age"], "left"
    ).select(
        "item_code",
        F.date_sub(F.lit(first_day), "age").alias("forecast_date"),
        F.zeroifnull("units").alias("actual"),
        "baseline",
        "forecast",
    )

    with new_edition(
        spark, output_folder(spark, out_dir, "demand_forecast")
    ) as edition_dir:
        forecast = write_table(forecast, f"{edition_dir}/forecast")
        metrics = forecast.selectExpr(
            "avg(abs(forecast - actual)) AS forecast_mean_absolute_error",
            "avg(abs(baseline - actual)) AS baseline_mean_absolute_error",
            "sum(forecast) AS forecast_total",
            "sum(actual) AS actual_total",
        )
        write_metrics(spark, edition_dir, metrics.first().asDict())
    return forecast


def _forecast_next_week(history: DataFrame, decay: float) -> DataFrame:
    """Compute each item's forecast and baseline for ``age <= 0`` from history (``age > 0``)."""
    totals = dict(history.groupBy("age").sum("units").collect())
    weighted_total = math.fsum(decay**age * total for age, total in totals.items())

    age, units = F.col("age"), F.col("units")
    share = F.try_divide(F.sum(F.pow(decay, age) * units), F.lit(weighted_total))
    velocity = (
        F.sum(F.when(age <= VELOCITY_DAYS + 1, units).otherwise(0)) / VELOCITY_DAYS
    )
    items = history.groupBy("item_code").agg(
        share.alias("share"), velocity.alias("baseline")
    )

    horizon = items.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(1 - HORIZON_DAYS)))
    )
    volume = F.get(
        constant_array(_weekday_baselines(totals), "double"), F.pmod(age, F.lit(7))
    )
    return horizon.withColumn(
        "forecast", F.greatest(F.col("share") * volume, F.lit(0.0))
    )


def _weekday_baselines(totals: dict[int, int]) -> list[float]:
    """Return median units per weekday (age modulo 7); unseen weekdays use the overall median."""
    ages = range(1, min(max(totals, default=1), 7 * _BASELINE_WEEKS) + 1)
    ages_by_weekday = (
        [age for age in ages if age % 7 == day] or ages for day in range(7)
    )
    return [
        median(totals.get(age, 0) for age in weekday_ages)
        for weekday_ages in ages_by_weekday
    ]
