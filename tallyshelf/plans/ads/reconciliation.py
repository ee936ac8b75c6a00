"""Quantify double counting in the three loads whose delete keys include a measure."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.plans.ads.campaign_stats import (
    CAMPAIGN_STATS,
    DELETE_KEY,
    ENDPOINTS,
    refresh_campaign_targets,
)
from tallyshelf.plans.keyed_loads import Target
from tallyshelf.plans.worksheets.loads import SITE, SOCIAL
from tallyshelf.session import concurrently, output_folder
from tallyshelf.sinks.tables import Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import read_responses, read_table

_SIDES = ("stored", "rekeyed")


class _ReconciliationSpec(NamedTuple):
    """A table's date and amount columns, default delete key and dimension-only delete key."""

    table: Table
    day: str
    amount: str
    default_key: Sequence[str]
    plain_key: Sequence[str]


_SITE = _ReconciliationSpec(
    SITE.table, "site_date", "revenue", SITE.keys, ["site_date"]
)
_SOCIAL = _ReconciliationSpec(
    SOCIAL.table, "ad_date", "amount_spent", SOCIAL.keys, ["campaign_name", "ad_date"]
)
_CAMPAIGNS = _ReconciliationSpec(
    CAMPAIGN_STATS, "stat_day", "spend", DELETE_KEY, ["campaign_id", "stat_day"]
)


def load_key_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how much the default delete keys overstate daily site revenue and ad spend.

    With those keys, a restated value does not replace the original row. This refreshes the three
    tables and compares each with a copy under ``rekeyed`` that uses a dimension-only key.
    Batches are parsed once and loaded into both the table and its copy.
    """
    output_dirs = (out_dir, output_folder(spark, out_dir, "rekeyed"))

    def load_amounts(
        spec: _ReconciliationSpec,
        refresh: Callable[[list[Target], DataFrame], None],
        source_df: DataFrame,
    ) -> DataFrame:
        table, date_col, amount_col, *delete_keys = spec
        warehouses = [
            Warehouse(spark, output_dir, table.name) for output_dir in output_dirs
        ]
        refresh(list(map(Target, warehouses, delete_keys)), source_df)
        side_dfs = (
            warehouse.read(table).select(
                F.col(date_col).alias("day"), F.zeroifnull(amount_col).alias(side)
            )
            for side, warehouse in zip(_SIDES, warehouses)
        )
        return union_all(*side_dfs).withColumn("target", F.lit(table.name))

    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    responses = read_responses(spark, data_dir, *ENDPOINTS)
    load_tasks = [
        partial(load_amounts, _SITE, SITE.refresh, sheet_rows),
        partial(load_amounts, _SOCIAL, SOCIAL.refresh, sheet_rows),
        partial(load_amounts, _CAMPAIGNS, refresh_campaign_targets, responses),
    ]
    agg_exprs = [
        F.expr(agg_sql)
        for side in _SIDES
        for agg_sql in (
            f"count({side}) AS {side}_rows",
            f"zeroifnull(sum({side})) AS {side}_amount",
        )
    ]
    daily_totals = (
        union_all(*concurrently(spark, load_tasks))
        .groupBy("target", "day")
        .agg(*agg_exprs)
    )
    return daily_totals.withColumn(
        "overstatement", F.try_divide("stored_amount", "rekeyed_amount")
    )
