"""Build batched API requests for content ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.joins import lookup
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.session import output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sources.tables import read_table


def sku_request_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 100
) -> DataFrame:
    """Write each seller account's OZON SKUs as batched JSON payloads for rating requests.

    The batch number is the SKU's 1-based ascending position divided by ``batch_size``, so batch 0
    has one fewer SKU. The table identifies accounts but contains no credentials.
    """
    skus = read_table(spark, data_dir, "ozon_cards").filter(
        "fbo_sku != 0 AND entity_name IS NOT NULL"
    )
    skus = skus.select("entity_name", "fbo_sku", "card_id")
    skus = with_running_total(
        skus, "place", F.lit(1), ["entity_name"], ["fbo_sku", "card_id"]
    )

    sorted_skus = F.sort_array(F.collect_list("fbo_sku")).cast("array<string>")
    batch_no = F.floor(F.col("place") / batch_size).alias("batch_no")
    batches = skus.groupBy("entity_name", batch_no).agg(
        F.count("*").alias("sku_count"),
        F.to_json(F.struct(sorted_skus.alias("skus"))).alias("payload"),
    )

    accounts = read_table(spark, data_dir, "dictionaries").filter("kind = 'account'")
    accounts = accounts.select("entity_name", "account_id").dropna().distinct()
    requests = lookup(batches, accounts, ["entity_name"], "inner")
    requests = requests.select(
        "entity_name", "account_id", "batch_no", "sku_count", "payload"
    )
    return publish_table(requests, output_folder(spark, out_dir, "sku_request_batches"))
