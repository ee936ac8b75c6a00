"""Schemas and readers for source tables at ``data_dir/NAME.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "order_lines": """
        line_id bigint, operation string, ordered_at timestamp_ntz, loaded_at timestamp_ntz,
        item_code string, barcode string, brand string, marketplace string, block string,
        wb_id string, ozon_sku string, warehouse string, qty bigint""",
    "inventory_rows": """
        row_id bigint, ledger string, article string, barcode string, sku bigint,
        warehouse string, qty decimal(18,4), reserved bigint, ship_date date""",
    "products": """
        row_id bigint, item_code string, name string, manager string, brand string,
        fbo_sku bigint, barcode string, legal_entity string, line string, mp_article string,
        marketplace string, a decimal(18,4), b decimal(18,4), base_price decimal(18,4),
        buyout_share decimal(18,4), return_share decimal(18,4)""",
    "prices": """
        price_id bigint, marketplace string, wb_id bigint, product_id bigint,
        price decimal(18,4), discount decimal(18,4), actual_date timestamp_ntz""",
    "ozon_cards": """
        card_id bigint, product_id bigint, fbo_sku bigint, barcode string, name string,
        primary_image string, entity_name string, updated_at timestamp_ntz, status string,
        stocks string, discounted_stocks string, commissions string, is_fbo_visible boolean,
        is_fbs_visible boolean, archived boolean, is_discounted boolean""",
    "wb_cards": """
        card_id bigint, wb_id bigint, imt_id bigint, entity_name string, name string,
        media string""",
    "dictionaries": """
        entry_id bigint, kind string, last_name string, email string, entity_name string,
        account_id string""",
    "reviews": """
        review_id bigint, marketplace string, sku bigint, created_at timestamp_ntz,
        parsed_at timestamp_ntz, rating int, text string""",
    "api_responses": """
        response_id bigint, endpoint string, pulled_at timestamp_ntz, account string,
        page bigint, page_size int, body string, gz_body binary""",
    "sheet_rows": """
        export_id bigint, row_no bigint, sheet string, run_date date, cells array<string>""",
    "attribution_rows": """
        row_id bigint, feed string, feed_date date, appsflyer_id string, event_name string,
        event_time_dt string, install_time_dt string, attributed_touch_time string,
        attributed_touch_type string, app_id string, media_source string, country_code string,
        campaign_id string, campaign string, agency string, af_siteid string, af_adset_id string,
        af_adset string, os_version string, install_time string, blocked_reason string,
        blocked_sub_reason string, fraud_reason string, fraud_sub_reason string""",
    "mail_messages": """
        message_id string, received_at timestamp_ntz, payload string,
        attachments array<struct<attachment_id string, data string>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_responses(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read the landed API responses for the given endpoints."""
    return read_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint").isin(*endpoints)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
