"""Warehouse table definitions and the writes that a load stages for them."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshelf.functions.literals import constant_array, map_lookup
from tallyshelf.operators.history import ADDED_BY, REMOVED_BY
from tallyshelf.operators.keys import find_duplicate_keys, require_empty
from tallyshelf.operators.skipping import index_options
from tallyshelf.sinks.files import Folder

# A batch is identified by its delivery date, extraction timestamp or streaming batch ID.
Batch = date | int

_STEP, _PART = "load_step", "load_part"
_UNDATED = "undated"

# Adjacent values are queried together, so each range of 2,048 values shares a bucket.
_RANGE_BITS = 11

# An append overwrites no existing partitions.
_APPEND: Mapping[str, list[int]] = {}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    A load rewrites only the affected partitions. Tables are partitioned by the date in ``by_day``,
    or by ranges of the numeric column ``by_range`` assigned round-robin to ``buckets`` buckets.
    The ``unique`` key is validated before publishing. ``weight`` names a column holding the number
    of logical rows each stored row represents. The ID column ``indexed_by`` supports lookups
    without a full table scan.
    """

    name: str
    columns: str
    by_day: str | None = None
    by_range: str | None = None
    buckets: int = 1
    unique: Sequence[str] = ()
    weight: str | None = None
    indexed_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def is_split(self) -> bool:
        return bool(self.by_day or self.by_range)

    @property
    def part(self) -> Column:
        if self.by_range:
            return F.pmod(F.shiftright(self.by_range, _RANGE_BITS), self.buckets).cast(
                "string"
            )
        day = F.col(self.by_day) if self.by_day else F.lit(None)
        return F.coalesce(day.cast("date").cast("string"), F.lit(_UNDATED))

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {
            partition for (partition,) in rows.select(self.part).distinct().collect()
        }


LOAD_LOG = Table(
    "load_log",
    """batch string, target string, rows_before bigint, deleted bigint, appended bigint,
    rows_after bigint""",
)


def part_of_folder(folder: str) -> str:
    return folder.rpartition("=")[2]


class Output:
    """A staged write, with each row tagged with the step that publishes it.

    ``rewrites`` maps each existing partition to the steps that overwrite it. If it is None, a step
    overwrites the partitions it writes to. If the rows come from a ``history``, the uniqueness
    check also covers the existing rows in that history.
    """

    def __init__(
        self,
        table: Table,
        rows: DataFrame,
        rewrites: Mapping[str, list[int]] | None,
        history: DataFrame | None = None,
    ):
        self.table = table
        self._history = history
        self._rows = rows
        self._rewrites = rewrites
        self._folder = f"{table.name}/{uuid.uuid4().hex}"

    def write(self, root: str) -> None:
        schema = self.table.schema.add(_STEP, "long").add(_PART, "string")
        rows = (
            self._rows.withColumn(_PART, self.table.part)
            .select(*schema.names)
            .to(schema)
        )
        # Rebalance to compact small partitions and logs into few files and split large ones.
        if self.table.is_split or self._rewrites == _APPEND:
            rows = rows.hint("rebalance", _STEP, _PART)
        options = {}
        if column := self.table.indexed_by:
            rows = rows.sortWithinPartitions(_STEP, _PART, column)
            options = index_options(column)
        rows.write.options(**options).partitionBy(_STEP, _PART).parquet(
            f"{root}/{self._folder}"
        )

    def check_key(self) -> None:
        if self._history is None:
            duplicates = find_duplicate_keys(self._rows, [*self.table.unique, _STEP])
        else:
            duplicates = _find_key_conflicts(self._history, self.table.unique)
        require_empty(duplicates, f"A key of {self.table.name} is not unique")

    def folders_after(self, step: int, existing: list[str], root: Folder) -> list[str]:
        """Return the table's directories after publishing ``step`` on top of ``existing``."""
        written = root.find(f"{self._folder}/{_STEP}={step}/{_PART}=*")
        if self._rewrites is not None:
            superseded = {
                partition
                for partition, steps in self._rewrites.items()
                if step in steps
            }
        else:
            superseded = (
                set(map(part_of_folder, written)) if self.table.is_split else {_UNDATED}
            )
        return [
            folder for folder in existing if part_of_folder(folder) not in superseded
        ] + written


def _find_key_conflicts(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with multiple active rows after any step, ignoring keys that contain nulls.

    Changes are pre-aggregated, so the window sorts only one row per step even for hot keys.
    """
    changes = history.dropna(subset=list(key)).selectExpr(
        *key, f"stack(2, {ADDED_BY}, 1, {REMOVED_BY}, -1) AS ({_STEP}, change)"
    )
    changes = changes.groupBy(*key, _STEP).agg(F.sum("change").alias("change"))
    active_count = F.sum("change").over(Window.partitionBy(*key).orderBy(_STEP))
    return changes.select(*key, _STEP, active_count.alias("copies")).filter(
        "copies > 1"
    )


class Load:
    """Staged changes to a job's tables for a sequence of batches. Step n is the n-th batch."""

    def __init__(
        self,
        spark: SparkSession,
        batches: Sequence[Batch],
        row_counts: Mapping[str, int],
        publish_each: bool,
    ):
        self.batches = list(batches)
        self.published_steps = range(
            1 if publish_each else len(batches), len(batches) + 1
        )
        self.log_entries: list[dict] = []
        self._spark = spark
        self._sizes = row_counts
        self._outputs: list[Output] = []

    def append(
        self, table: Table, rows: DataFrame, batch_col: str | None = None
    ) -> None:
        """Append each row as part of the batch in ``batch_col``, or the last batch if omitted."""
        step = self._step_of(rows, batch_col) if batch_col else F.lit(len(self.batches))
        step = F.greatest(step, F.lit(self.published_steps.start))
        self._outputs.append(Output(table, rows.withColumn(_STEP, step), _APPEND))

    def replace(
        self, table: Table, rows: DataFrame, parts_of: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned.

        If a partition may become empty, ``parts_of`` must have a row in every partition to replace.
        """
        step = len(self.batches)
        rewrites = (
            None
            if parts_of is None
            else dict.fromkeys(table.parts_of(parts_of), [step])
        )
        self._outputs.append(
            Output(table, rows.withColumn(_STEP, F.lit(step)), rewrites)
        )

    def apply(self, table: Table, history: DataFrame) -> None:
        """Apply a checkpointed history containing all existing rows of the affected partitions.

        A step rewrites the partitions from which it deletes a published row. Other partitions keep
        their files and gain a directory with the new rows. A single job writes all steps.
        """
        first_step = self.published_steps.start
        last_step = len(self.batches)
        added_step = F.zeroifnull(self._step_of(history, ADDED_BY))
        removed_step = F.coalesce(
            self._step_of(history, REMOVED_BY), F.lit(last_step + 1)
        )
        history = history.withColumns({ADDED_BY: added_step, REMOVED_BY: removed_step})

        row_count = F.sum(table.weight) if table.weight else F.count("*")
        interval_counts = history.groupBy(table.part, ADDED_BY, REMOVED_BY).agg(
            row_count
        )
        appended = Counter()
        deleted = Counter()
        delete_steps = defaultdict(set)
        for partition, start, end, count in interval_counts.collect():
            appended[start] += count
            deleted[end] += count
            if end <= last_step and (start == 0 or max(start, first_step) < end):
                delete_steps[partition].add(max(end, first_step))
        self._log(table, appended, deleted)

        rewrites = {
            partition: sorted(steps) for partition, steps in delete_steps.items()
        }
        insert_steps = F.array(
            F.when(F.col(ADDED_BY) > 0, F.greatest(ADDED_BY, F.lit(first_step)))
        )
        rewrite_steps = F.coalesce(
            map_lookup(table.part, rewrites, "array<bigint>"), F.array()
        )
        versions = history.withColumn(
            _STEP, F.explode(F.array_union(insert_steps, rewrite_steps))
        )
        active_rows = versions.filter(
            f"{ADDED_BY} <= {_STEP} AND {_STEP} < {REMOVED_BY}"
        )
        self._outputs.append(Output(table, active_rows, rewrites, history))

    def outputs(self) -> list[Output]:
        """Return all staged writes, including new load log entries."""
        if not self.log_entries:
            return self._outputs
        log_rows = self._spark.createDataFrame(pa.Table.from_pylist(self.log_entries))
        return [*self._outputs, Output(LOAD_LOG, log_rows, _APPEND)]

    def _step_of(self, rows: DataFrame, batch_col: str) -> Column:
        batches = constant_array(
            self.batches, rows.schema[batch_col].dataType.simpleString()
        )
        return F.array_position(batches, F.col(batch_col))

    def _log(self, table: Table, appended: Counter, deleted: Counter) -> None:
        row_count = self._sizes.get(table.name, 0)
        for step, batch in enumerate(self.batches, start=1):
            rows_before = row_count
            row_count = row_count + appended[step] - deleted[step]
            self.log_entries.append(
                {
                    "batch": str(batch),
                    "target": table.name,
                    "rows_before": rows_before,
                    "deleted": deleted[step],
                    "appended": appended[step],
                    "rows_after": row_count,
                    _STEP: max(step, self.published_steps.start),
                }
            )
