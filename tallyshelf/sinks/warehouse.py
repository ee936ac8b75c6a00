"""Versioned Parquet tables that persist across runs of a job.

Parquet supports neither row deletes nor atomic file swaps. A load therefore writes changed
partitions to new directories, then commits a small version file listing each table's directories
and the batches loaded so far. Creating that file atomically updates all of the job's tables.
An interrupted run loses no data, and reruns are idempotent because committed batches are skipped.

Only one run may write a job's tables at a time. Old directories are not deleted.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import empty_table
from tallyshelf.operators.keys import DataError
from tallyshelf.session import concurrently, output_folder
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.tables import Batch, Load, Output, Table, part_of_folder

log = logging.getLogger(__name__)


class _BatchFingerprint(NamedTuple):
    """A batch's row count, content checksum and source file metadata checksum."""

    rows: int
    content: str
    files: str | None


@dataclass(frozen=True)
class _Version:
    """Manifest of each batch's first version and fingerprint, and each table's paths and size."""

    number: int = 0
    published_in: dict[str, int] = field(default_factory=dict)
    landed: dict[str, _BatchFingerprint] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    settings: dict[str, object] = field(default_factory=dict)


class Warehouse:
    """The versioned tables of one job, stored under ``out_dir/job``.

    Each batch is published as its own version, even when several are loaded together.
    With ``publish_each=False``, only the final version is published, which writes less data.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        job: str,
        *,
        publish_each: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, output_folder(spark, out_dir, job))
        self._publish_each = publish_each
        self._version = self._read_version(self.folder.find_last("_versions/*.json"))
        self._landed: dict[str, _BatchFingerprint] = {}
        self._settings = self._version.settings

    def hold_to(self, **settings: object) -> None:
        """Record the load settings, raising if existing tables were loaded with different ones."""
        self._settings = json.loads(json.dumps(settings))
        if self._version.number and self._settings != self._version.settings:
            raise DataError(
                f"{self.folder.path} was loaded with {self._version.settings}; "
                f"use another folder for {self._settings}"
            )

    def has(self, batch: Batch) -> bool:
        return str(batch) in self._version.published_in

    def precedes(self, rows: DataFrame, batch_col: str) -> bool:
        """Return whether every loaded batch is earlier than all batches in ``rows``."""
        last_loaded = max(self._version.published_in, default=None)
        first_incoming = last_loaded and rows.agg(F.min(batch_col)).first()[0]
        return first_incoming is None or last_loaded < str(first_incoming)

    def size(self, table: Table) -> int:
        """Return the row count, which is tracked only for tables loaded from histories."""
        return self._version.sizes.get(table.name, 0)

    def read(
        self,
        table: Table,
        *,
        parts_of: DataFrame | None = None,
        after: Batch | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has not been written yet.

        ``parts_of`` prunes the read to the partitions of those rows. ``after`` reads the snapshot
        as of that batch, and raises if the batch was only published together with later ones.
        """
        version = self._version
        if after is not None:
            number = version.published_in.get(str(after))
            version_batches = (
                batch for batch, n in version.published_in.items() if n == number
            )
            if max(version_batches, default=None) != str(after):
                raise DataError(
                    f"No version holds the tables as they stood after {after}"
                )
            version = self._read_version(_version_file(number))
        folders = version.folders.get(table.name, [])
        if folders and table.is_split and parts_of is not None:
            partitions = table.parts_of(parts_of)
            folders = [
                folder for folder in folders if part_of_folder(folder) in partitions
            ]
        if not folders:
            return empty_table(self.spark, table.schema)
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        return self.spark.read.schema(table.columns).parquet(*paths)

    def pending(
        self,
        rows: DataFrame,
        batch_col: str,
        through: date | None = None,
        row_filter: Column | None = None,
    ) -> tuple[list[Batch], DataFrame]:
        """Return the pending batches up to ``through``, in order, along with their rows.

        If a batch arrives out of order, or its rows matching ``row_filter`` have changed since it
        was loaded, the next load restarts from the version before it. A loaded batch may expire
        from the source entirely, but losing only some of its rows is an error.
        """
        batches = self._take_stock(
            rows, batch_col, F.lit(True) if row_filter is None else row_filter
        )
        last_loaded = max(self._version.published_in, default="")
        eligible = [
            b
            for b in batches
            if through is None or b <= through or str(b) <= last_loaded
        ]
        for batch in map(str, eligible):
            fingerprint = self._version.landed.get(batch)
            if not fingerprint or fingerprint.content != self._landed[batch].content:
                self._rewind(batch)
                break

        to_load = [b for b in eligible if not self.has(b)]
        if len(to_load) == len(batches):
            return to_load, rows
        if not to_load:
            return to_load, rows.limit(0)
        return to_load, rows.filter(
            F.col(batch_col).between(
                *_batch_literals(rows, batch_col, [to_load[0], to_load[-1]])
            )
        )

    @contextmanager
    def load(self, batches: Sequence[Batch]) -> Iterator[Load]:
        """Stage the changes for ``batches``, then write and publish them when the block exits."""
        load = Load(self.spark, batches, self._version.sizes, self._publish_each)
        yield load
        outputs = load.outputs()
        writes = [partial(output.write, self.folder.path) for output in outputs]
        checks = [output.check_key for output in outputs if output.table.unique]
        concurrently(self.spark, writes + checks)
        for step in load.published_steps:
            self._publish(load, step, outputs)

    def _take_stock(
        self, rows: DataFrame, batch_col: str, row_filter: Column
    ) -> list[Batch]:
        """Fingerprint and list source batches, scanning only those with new or changed files."""
        metadata_cols = [
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        ]
        file_checksum = (
            _checksum(row_filter, metadata_cols)
            if rows.inputFiles()
            else F.max(F.lit(None))
        )
        loaded, unchanged = self._version.landed, []
        for batch, checksum in (
            rows.groupBy(batch_col).agg(file_checksum).collect() if loaded else []
        ):
            if (
                checksum
                and str(batch) in loaded
                and loaded[str(batch)].files == checksum
            ):
                unchanged.append(batch)
        to_scan = rows.filter(
            ~F.col(batch_col).isin(_batch_literals(rows, batch_col, unchanged))
        ).groupBy(batch_col)
        scanned = to_scan.agg(
            F.count_if(row_filter), _checksum(row_filter, rows.columns), file_checksum
        ).collect()
        self._landed = {str(batch): loaded[str(batch)] for batch in unchanged}
        self._landed |= {
            str(batch): _BatchFingerprint(*stats) for batch, *stats in scanned
        }
        return sorted([*unchanged, *(batch for batch, *_ in scanned)])

    def _publish(self, load: Load, step: int, outputs: list[Output]) -> None:
        previous = self._version
        folders = dict(previous.folders)
        for output in outputs:
            existing = folders.get(output.table.name, [])
            folders[output.table.name] = output.folders_after(
                step, existing, self.folder
            )
        new_batches = [
            str(batch) for batch in load.batches[:step] if not self.has(batch)
        ]
        entries = [entry for entry in load.log_entries if entry["batch"] in new_batches]
        published_in = previous.published_in | dict.fromkeys(
            new_batches, previous.number + 1
        )
        fingerprints = {
            batch: fp for batch, fp in self._landed.items() if batch in published_in
        }
        version = _Version(
            previous.number + 1,
            published_in,
            previous.landed | fingerprints,
            folders,
            previous.sizes
            | {entry["target"]: entry["rows_after"] for entry in entries},
            self._settings,
        )
        self.folder.create(_version_file(version.number), json.dumps(asdict(version)))
        self._version = version
        for entry in entries:
            log.info(
                "%(target)s, %(batch)s: %(appended)d added, %(deleted)d removed", entry
            )

    def _rewind(self, from_batch: str) -> None:
        """Roll back to the latest version that excludes ``from_batch`` and all later batches."""
        current = self._version
        stale_versions = [
            n for batch, n in current.published_in.items() if batch >= from_batch
        ]
        if not stale_versions:
            return
        valid_versions = [
            n for n in current.published_in.values() if n < min(stale_versions)
        ]
        base = self._read_version(
            _version_file(max(valid_versions)) if valid_versions else None
        )
        for batch in current.published_in.keys() - base.published_in.keys():
            if (
                batch not in self._landed
                or self._landed[batch].rows < current.landed[batch].rows
            ):
                raise DataError(
                    f"{from_batch} has changed, but {batch} lost rows and cannot be reloaded"
                )
        log.warning(
            "%s has changed; reloading everything after version %d",
            from_batch,
            base.number,
        )
        self._version = replace(base, number=current.number)

    def _read_version(self, name: str | None) -> _Version:
        manifest = json.loads(self.folder.read(name)) if name else {}
        fingerprints = {
            batch: _BatchFingerprint(*stats)
            for batch, stats in manifest.pop("landed", {}).items()
        }
        return _Version(landed=fingerprints, **manifest)


def _checksum(row_filter: Column, columns: Sequence[str]) -> Column:
    """Build an order-independent checksum. Null flags are included as xxhash64 skips nulls."""
    row_hash = F.when(row_filter, F.xxhash64(*columns, *map(F.isnull, columns)))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(20)"))).cast("string")


def _batch_literals(
    rows: DataFrame, batch_col: str, batches: Sequence[Batch]
) -> list[Column]:
    return [
        F.lit(str(batch)).cast(rows.schema[batch_col].dataType) for batch in batches
    ]


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"
