"""Read paginated API responses up to the point where a sequential client would have stopped.

Pages are validated independently and in parallel. An account's pagination ends at the lowest page
number with a stop reason, which takes one aggregation regardless of the page count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.documents import with_json
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import lookup, matching, adaptive_semi_join
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.session import checkpoint

# Records per page when the request does not specify a page size.
DEFAULT_PAGE_SIZE = 1000

COMPLETE = "complete"

_ACCOUNT_PULL_KEY = ["pulled_at", "account"]


class PagedResponses:
    """The landed responses of one endpoint, each shaped as ``{code, data: {list, page_info}}``.

    Pagination stops before a missing, malformed, error or empty page. It stops after the last page
    according to that page's ``total_page`` or, if the field is absent or ``counted`` is false,
    after a partial page. Duplicate pages are deduplicated by keeping the first response.
    """

    def __init__(self, responses: DataFrame, *, counted: bool = True):
        self._responses = repartition_small_scan(
            responses.select(
                "response_id", *_ACCOUNT_PULL_KEY, "page", "page_size", "body"
            )
        )
        pages = checkpoint(
            _add_missing_pages(_summarize_pages(self._responses, counted))
        )
        stop_pages = pages.filter("page >= 1 AND stop IS NOT NULL")
        stop_pages = stop_pages.selectExpr(
            *_ACCOUNT_PULL_KEY,
            "page AS stop_page",
            "stop AS stop_reason",
            "error AS stop_error",
        )
        last_page_read = F.col("stop_page") - (F.col("stop_reason") != COMPLETE).cast(
            "int"
        )
        pages = lookup(
            pages,
            first_per_key(stop_pages, _ACCOUNT_PULL_KEY, ["stop_page"]),
            _ACCOUNT_PULL_KEY,
        )
        self._pages = pages.withColumn("read", F.col("page").between(1, last_page_read))

    def status(self) -> DataFrame:
        """Return the stop reason and the read and ignored counts for each pull and account."""
        return self._endings().drop("stop_error")

    def broken_off(self) -> DataFrame:
        """Return the incomplete :meth:`status` rows, with any error ``code`` and ``message``."""
        incomplete = self._endings().filter(F.col("stop_reason") != COMPLETE)
        return incomplete.select("*", "stop_error.*").drop("stop_error")

    def records(self, fields: str, pulls: DataFrame | None = None) -> DataFrame:
        """Return each ``record`` of the pages read, with its response ID and 1-based ``position``.

        Non-object elements become null records. ``pulls`` filters the pages to the given
        ``pulled_at`` and ``account`` pairs.
        """
        pages_read = self._pages.filter("read")
        if pulls is not None:
            pages_read = matching(pages_read, pulls, _ACCOUNT_PULL_KEY)
        pages = adaptive_semi_join(self._responses, pages_read, ["response_id"])
        pages = with_json(pages, "body", "body", page_type(fields))
        exploded = F.posexplode("body.data.list").alias("index", "record")
        records = pages.select("response_id", *_ACCOUNT_PULL_KEY, exploded)
        return records.withColumn("position", F.col("index") + 1).drop("index")

    def _endings(self) -> DataFrame:
        return self._pages.groupBy(*_ACCOUNT_PULL_KEY, "stop_reason", "stop_error").agg(
            F.count_if("read").alias("pages_read"),
            F.sum(F.when(F.col("read"), F.col("records")).otherwise(0)).alias(
                "records"
            ),
            (F.sum("landed") - F.count_if("read")).alias("pages_ignored"),
        )


def page_type(fields: str) -> str:
    """Return the DDL schema of a page whose records have the given fields."""
    return f"""struct<code bigint, message string, data struct<
        list array<struct<{fields}>>, page_info struct<total_page bigint>>>"""


def _summarize_pages(responses: DataFrame, counted: bool) -> DataFrame:
    """Compute each page's record count and ``stop`` reason without parsing the record fields."""
    record_count = F.zeroifnull(F.array_size("body.data.list"))
    is_last = record_count < F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE))
    if counted:
        is_last = F.coalesce(
            F.col("page") >= F.col("body.data.page_info.total_page"), is_last
        )
    stop_reason = (
        F.when(F.isnull("body"), "bad_body")
        .when(~F.col("body.code").eqNullSafe(0), "api_error")
        .when(record_count == 0, "empty_page")
        .when(is_last, COMPLETE)
    )
    return with_json(responses, "body", "body", page_type("unread string")).select(
        *_ACCOUNT_PULL_KEY,
        "page",
        "response_id",
        record_count.alias("records"),
        stop_reason.alias("stop"),
        F.when(stop_reason == "api_error", F.struct("body.code", "body.message")).alias(
            "error"
        ),
    )


def _add_missing_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and add placeholders where page 1 or a page's successor is missing."""
    expected_pages = F.array_distinct(
        F.array("page", F.try_add("page", F.lit(1)), F.lit(1))
    )
    candidates = pages.withColumn("wanted", F.explode(expected_pages)).selectExpr(
        *_ACCOUNT_PULL_KEY,
        "wanted AS page",
        "wanted != page AS absent",
        "if(wanted = page, stop, 'missing_page') AS stop",
        "if(wanted = page, error, NULL) AS error",
        "response_id",
        "records",
    )
    response_count = F.count_if(~F.col("absent"))
    return first_per_key(
        candidates,
        [*_ACCOUNT_PULL_KEY, "page"],
        ["absent", "response_id"],
        landed=response_count,
    )
