"""Detect schema drift by reporting the JSON values that the jobs have to parse as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.documents import find_json_type_mismatches
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.plans.ads.campaigns import NAME_RECORD, REPORT_RECORD
from tallyshelf.plans.cards.documents import DOCUMENT_TYPES
from tallyshelf.plans.content.ratings import RATING_BODY
from tallyshelf.session import output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sources.pages import page_type
from tallyshelf.sources.tables import read_responses, read_table

_BODY_TYPES = {
    "rating": RATING_BODY,
    "report": page_type(REPORT_RECORD),
    "campaigns": page_type(NAME_RECORD),
}


def json_value_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every JSON value in the cards and API responses that does not match its schema.

    ``source`` is the card column or API endpoint, and ``row_id`` is the card or response ID.
    ``path`` locates the value, and ``expected`` and ``found`` give its declared and actual JSON
    types. For a malformed document, ``found`` is ``invalid``.
    """
    cards = read_table(spark, data_dir, "ozon_cards")
    json_by_source = {name: cards.select("card_id", name) for name in DOCUMENT_TYPES}
    for name in _BODY_TYPES:
        json_by_source[name] = repartition_small_scan(
            read_responses(spark, data_dir, name).select("response_id", "body")
        )

    def find_rejects(source: str, schema: str) -> DataFrame:
        mismatches = find_json_type_mismatches(
            json_by_source[source].toDF("row_id", "text"), "text", schema
        )
        return mismatches.select(
            F.lit(source).alias("source"), "row_id", "path", "expected", "found"
        )

    rejects = union_all(
        *(find_rejects(*item) for item in (DOCUMENT_TYPES | _BODY_TYPES).items())
    )
    return publish_table(rejects, output_folder(spark, out_dir, "json_value_rejects"))
