"""Cross-channel ad spend and revenue, computed directly from the raw data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import checked_downcast
from tallyshelf.functions.text import is_blank
from tallyshelf.operators.columns import decimals_to_double, union_all
from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.history import get_current_rows
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.ads.campaigns import campaign_daily_latest
from tallyshelf.plans.ads.sponsored import ad_rows, open_reports, sponsored_history
from tallyshelf.plans.worksheets.loads import PRODUCTS, SEARCH, SHOPPING, SITE, SOCIAL
from tallyshelf.session import checkpoint, checkpoint_all
from tallyshelf.sources.tables import read_responses, read_table

# The search engine reports cost in micros (millionths of a currency unit).
_COST = "cost_micros / 1000000"

_CHANNEL_DAY = ("channel", "ad_date")
_MEASURES = ("spend", "clicks", "conversions")


def ad_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend, clicks and conversions for the five ad channels, with site revenue.

    Each day uses only the latest delivery that covers it. Loads never delete rows from that
    delivery, so they do not need to be replayed.
    """
    agg_exprs = (
        F.expr(f"double(zeroifnull(sum({name}))) AS {name}") for name in _MEASURES
    )
    delivery_totals = (
        _read_channel_rows(spark, data_dir)
        .groupBy(*_CHANNEL_DAY, "delivery")
        .agg(*agg_exprs)
    )
    daily_totals = last_per_key(delivery_totals, _CHANNEL_DAY, ["delivery"]).drop(
        "delivery"
    )
    site = SITE.rows(read_table(spark, data_dir, "sheet_rows"))
    site = site.withColumnRenamed("site_date", "ad_date")
    site = site.groupBy("ad_date").agg(
        F.max_by("revenue", "run_date").alias("site_revenue")
    )
    daily_totals = lookup(daily_totals, site, ["ad_date"])
    return daily_totals.withColumn("spend_share", F.try_divide("spend", "site_revenue"))


def ad_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 7,
    min_history_days: int = 4,
    factor: Decimal = Decimal(3),
) -> DataFrame:
    """Return the days on which a campaign's spend exceeded ``factor`` times its rolling median.

    The median covers the days with data in the preceding ``window_days`` and requires at least
    ``min_history_days`` of them. Spend is summed as a decimal and compared exactly, in cents.
    Amounts with more than 26 integer digits overflow and raise an error.
    """
    grouped = _read_channel_rows(spark, data_dir).groupBy(
        *_CHANNEL_DAY, "delivery", "campaign"
    )
    total_spend = F.zeroifnull(
        F.sum(checked_downcast(F.col("spend"), "decimal(38,12)"))
    )
    delivery_spend = checkpoint(grouped.agg(F.round(total_spend, 2).alias("spend")))
    latest = delivery_spend.groupBy(*_CHANNEL_DAY).agg(
        F.max("delivery").alias("delivery")
    )
    daily_spend = lookup(
        delivery_spend.filter(~is_blank("campaign")),
        latest,
        latest.columns,
        "left_semi",
    )

    campaign_window = Window.partitionBy("channel", "campaign").orderBy(
        F.unix_date("ad_date")
    )
    prior_spend = F.sort_array(
        F.collect_list("spend").over(campaign_window.rangeBetween(-window_days, -1))
    )
    middle_sum_sql = (
        "get(before, int((size(before) - 1) / 2)) + get(before, int(size(before) / 2))"
    )
    daily_spend = daily_spend.withColumn("before", prior_spend).selectExpr(
        "channel",
        "campaign",
        "ad_date",
        "spend",
        f"({middle_sum_sql}) * 0.5 AS usual_spend",
        "size(before) AS history_days",
    )
    median_spend = F.col("usual_spend")
    is_spike = (median_spend > 0) & (
        F.col("spend") > median_spend * Decimal(str(factor))
    )
    return decimals_to_double(
        daily_spend.filter(is_spike & (F.col("history_days") >= min_history_days))
    )


def product_ad_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS) per web-shop product across shopping and sponsored ads.

    Sponsored ads are joined on the product's latest ASIN. Products that share an ASIN are each
    attributed its full spend and revenue.
    """
    sheets = read_table(spark, data_dir, "sheet_rows")
    reports = open_reports(read_responses(spark, data_dir, "sponsored"))
    products, shopping, sponsored = checkpoint_all(
        PRODUCTS.rows(sheets).select("run_date", "id", "asin"),
        SHOPPING.rows(sheets).selectExpr(
            "run_date",
            *SHOPPING.keys,
            f"{_COST} AS spend",
            "conversions * value_per_conversion AS revenue",
        ),
        ad_rows(reports).selectExpr(
            "pulled_at", "advertised_asin", "ad_date", "spend", "sales30d AS revenue"
        ),
    )

    asin_sort_key = F.when(
        ~is_blank("asin"), F.struct(-F.unix_date("run_date"), "asin")
    )
    products = get_current_rows(PRODUCTS.history(products)).filter(~is_blank("id"))
    products = products.groupBy("id").agg(F.min_by("asin", asin_sort_key).alias("asin"))
    shopping = _aggregate_by_product(
        "shopping", get_current_rows(SHOPPING.history(shopping)), "item_id AS id"
    )
    sponsored = get_current_rows(sponsored_history(sponsored))
    sponsored = _aggregate_by_product("sponsored", sponsored, "advertised_asin AS asin")

    product_totals = lookup(products.join(shopping, "id", "left"), sponsored, ["asin"])
    roas_sql = "try_divide(shopping_revenue + sponsored_revenue, shopping_spend + sponsored_spend)"
    return product_totals.fillna(0.0).withColumn("roas", F.expr(roas_sql))


def _aggregate_by_product(
    channel: str, ads: DataFrame, product_key_sql: str
) -> DataFrame:
    agg_exprs = (
        F.sum(name).alias(f"{channel}_{name}") for name in ("spend", "revenue")
    )
    return ads.groupBy(F.expr(product_key_sql)).agg(*agg_exprs)


def _read_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all five channels with a ``delivery`` timestamp, dropping rows without a date."""
    sheets = read_table(spark, data_dir, "sheet_rows")
    sponsored = ad_rows(open_reports(read_responses(spark, data_dir, "sponsored")))
    sheet_cols = ["ad_date", "run_date::timestamp_ntz", "campaign_name"]
    channels = {
        "sponsored": sponsored.selectExpr(
            "ad_date",
            "pulled_at",
            "string(campaign_id)",
            "spend",
            "clicks",
            "purchases30d",
        ),
        "shopping": SHOPPING.rows(sheets).selectExpr(
            *sheet_cols, _COST, "clicks", "conversions"
        ),
        "search": SEARCH.rows(sheets).selectExpr(
            *sheet_cols, _COST, "clicks", "conversions"
        ),
        "social": SOCIAL.rows(sheets).selectExpr(
            *sheet_cols, "amount_spent", "link_clicks", "purchases"
        ),
        # Already deduplicated to each campaign's latest rows, so each day is a single delivery.
        "video": campaign_daily_latest(spark, data_dir).selectExpr(
            "stat_day",
            "stat_day::timestamp_ntz",
            "campaign_id",
            "spend",
            "clicks",
            "conversion",
        ),
    }
    output_cols = ["ad_date", "delivery", "campaign", *_MEASURES]
    channel_dfs = (
        df.toDF(*output_cols).withColumn("channel", F.lit(channel))
        for channel, df in channels.items()
    )
    return union_all(*channel_dfs).dropna(subset="ad_date")
