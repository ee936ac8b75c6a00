"""Incremental worksheet loads. Each run restates recent days and replaces rows by key sets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.text import empty_to_null, is_blank
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.history import is_placeholder, replace_by_key_sets
from tallyshelf.operators.joins import merge_lookup_tables
from tallyshelf.operators.partitioning import repeat_rows
from tallyshelf.plans.keyed_loads import Target, load_targets
from tallyshelf.plans.worksheets.checks import detect_header_drift
from tallyshelf.plans.worksheets.layouts import LAYOUTS
from tallyshelf.session import checkpoint, concurrently
from tallyshelf.sinks.tables import LOAD_LOG, Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.sheets import SheetColumn, read_sheets, find_unparseable_cells
from tallyshelf.sources.tables import read_table

SHOPPING_PLATFORM = "Google shopping"

MISSING_COLUMNS = Table(
    "missing_columns",
    "export_id bigint, sheet string, run_date date, missing array<string>",
)
CELL_REJECTS = Table(
    "cell_rejects",
    """export_id bigint, row_no bigint, run_date date, column_name string, cell string,
    expected string""",
)


@dataclass(frozen=True)
class SheetLoad:
    """Defines how ``sheets`` sharing a layout are transformed and replace rows in ``table``."""

    table: Table
    sheets: tuple[str, ...]
    keys: Sequence[str]
    reshape: Callable[[DataFrame], DataFrame] = lambda rows: rows
    is_missing: Callable[[Column], Column] = is_placeholder

    @property
    def layout(self) -> tuple[SheetColumn, ...]:
        return LAYOUTS[self.sheets[0]]

    def rows(self, sheet_rows: DataFrame) -> DataFrame:
        """Return the parsed and reshaped rows that each run appends."""
        return self.reshape(read_sheets(sheet_rows, self.sheets, self.layout))

    def history(self, rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        return replace_by_key_sets(
            rows, "run_date", self.keys, existing, self.is_missing
        )

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        through: date | None,
    ) -> Warehouse:
        """Load pending runs, recording missing columns and unparseable cells."""
        warehouse = Warehouse(spark, out_dir, self.table.name)
        sheet_rows = read_table(spark, data_dir, "sheet_rows")
        self.refresh([Target(warehouse, self.keys)], sheet_rows, through)
        return warehouse

    def refresh(
        self,
        targets: Sequence[Target],
        sheet_rows: DataFrame,
        through: date | None = None,
    ) -> None:
        """Load each of the ``targets`` using its own delete key, parsing the sheets only once."""
        for warehouse, delete_key in targets:
            warehouse.hold_to(delete_key=delete_key)
        in_scope = F.col("sheet").isin(*self.sheets)
        load_targets(
            targets,
            sheet_rows,
            "run_date",
            self._parse,
            self._store,
            through=through,
            used=in_scope,
        )

    def _parse(self, sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        parsed = checkpoint(read_sheets(sheet_rows, self.sheets, self.layout))
        rows = self.reshape(parsed).select(*self.table.schema.names)
        missing_columns = detect_header_drift(sheet_rows, *self.sheets).filter(
            "NOT strict_ok"
        )
        return rows, missing_columns, find_unparseable_cells(parsed, self.layout)

    def _store(
        self,
        target: Target,
        run_dates: Sequence[date],
        rows: DataFrame,
        missing_columns: DataFrame,
        rejects: DataFrame,
    ) -> None:
        existing = target.warehouse.read(self.table, parts_of=rows)
        history = checkpoint(
            replace(self, keys=target.delete_key).history(rows, existing)
        )
        with target.warehouse.load(run_dates) as load:
            load.apply(self.table, history)
            load.append(MISSING_COLUMNS, missing_columns, "run_date")
            load.append(CELL_REJECTS, rejects, "run_date")


def _merge_main_and_test(rows: DataFrame) -> DataFrame:
    main, test = (
        rows.filter(F.col("sheet") == sheet).select(
            "run_date", "id", "title", "asin", "link"
        )
        for sheet in ("product_main", "product_test")
    )
    return merge_lookup_tables(main, test, ["run_date", "id"])


def _aggregate_daily_max(readings: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("revenue", "visitors", "orders"))
    return (
        readings.groupBy("site_date", "run_date")
        .agg(*max_exprs)
        .dropna(subset="site_date")
    )


PRODUCTS = SheetLoad(
    Table(
        "product_dictionary",
        "id string, title string, asin string, link string, run_date date, copies bigint",
        weight="copies",
    ),
    sheets=("product_main", "product_test"),
    keys=("id", "asin"),
    reshape=_merge_main_and_test,
    is_missing=is_blank,
)
SITE = SheetLoad(
    Table(
        "site_daily",
        "site_date date, run_date date, revenue double, visitors double, orders double",
    ),
    sheets=("site",),
    keys=("revenue", "site_date"),
    reshape=_aggregate_daily_max,
)
SHOPPING = SheetLoad(
    Table(
        "shopping_ads",
        """export_id bigint, row_no bigint, run_date date, item_id string, ad_date date,
        campaign_name string, impressions double, clicks double, cost_micros double,
        conversions double, value_per_conversion double, ctr double, platform string""",
        by_day="ad_date",
    ),
    sheets=("shopping",),
    keys=("item_id", "ad_date"),
    reshape=lambda rows: rows.withColumns(
        {
            "item_id": empty_to_null("item_id"),
            "campaign_name": empty_to_null("campaign_name"),
            "platform": F.lit(SHOPPING_PLATFORM),
        }
    ),
)
SEARCH = SheetLoad(
    Table(
        "search_ads",
        """export_id bigint, row_no bigint, run_date date, campaign_name string, ad_date date,
        impressions double, clicks double, cost_micros double, conversions double,
        value_per_conversion double""",
        by_day="ad_date",
    ),
    sheets=("search",),
    keys=("campaign_name", "ad_date"),
)
SOCIAL = SheetLoad(
    Table(
        "social_ads",
        """export_id bigint, row_no bigint, run_date date, ad_date date, campaign_name string,
        amount_spent double, reach double, frequency double, link_clicks double,
        content_views double, adds_to_cart double, checkouts double, purchases bigint,
        purchases_value double, cpm double, cpc_link double, cost_per_content_view double,
        cost_per_add_to_cart double, cost_per_checkout double, cost_per_purchase double,
        cpc_all double, ctr_link double""",
        by_day="ad_date",
    ),
    sheets=("social",),
    keys=("purchases_value", "ad_date"),
    reshape=lambda rows: rows.withColumn(
        "purchases", F.col("purchases").try_cast("bigint")
    ),
)


def worksheets_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Load all six worksheets into their five tables up to ``run_date``, and return the run log.

    The tables load concurrently and each tracks its own committed runs, so a run interrupted
    between tables resumes without loading any of them twice.
    """
    loads = (PRODUCTS, SITE, SHOPPING, SEARCH, SOCIAL)
    tasks = (partial(load.run, spark, data_dir, out_dir, run_date) for load in loads)
    log = union_all(
        *(warehouse.read(LOAD_LOG) for warehouse in concurrently(spark, tasks))
    )
    return log.withColumn("batch", F.to_date("batch")).withColumnRenamed(
        "batch", "run_date"
    )


def product_dictionary_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Merge and load the main and test product sheets, replacing rows by id and ASIN key sets.

    The main sheet takes precedence even when its cell is empty, and a main row counts once per
    test row with the same id. Such a row is stored once with a ``copies`` count and expanded in
    the returned DataFrame.
    """
    products = PRODUCTS.run(spark, data_dir, out_dir, run_date).read(PRODUCTS.table)
    return repeat_rows(products, "copies")


def site_daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    delete_key: Sequence[str] = SITE.keys,
) -> DataFrame:
    """Load daily site revenue, visitors and orders, replacing rows by revenue and date key sets.

    The sheet holds running totals, so each daily value is the maximum for that day. Revenue is
    part of the default ``delete_key``, so a day whose revenue is restated also keeps its old row.
    """
    load = replace(SITE, keys=delete_key)
    return load.run(spark, data_dir, out_dir, run_date).read(load.table)


def shopping_ads_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Load the shopping ads sheet with a platform tag, replacing rows by item and date key sets."""
    return SHOPPING.run(spark, data_dir, out_dir, run_date).read(SHOPPING.table)


def search_ads_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Parse and load the search ads sheet, replacing rows by campaign and date key sets."""
    return SEARCH.run(spark, data_dir, out_dir, run_date).read(SEARCH.table)


def social_ads_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    delete_key: Sequence[str] = SOCIAL.keys,
) -> DataFrame:
    """Load currency-formatted social ads, replacing rows by purchase value and date key sets."""
    load = replace(SOCIAL, keys=delete_key)
    return load.run(spark, data_dir, out_dir, run_date).read(load.table)
