"""Assemble CSV records from lines that Spark reads in parallel blocks (file splits).

A line break ends a record unless it is inside quotes. A first scan computes each block's final
quote state for both possible initial states: outside and inside quotes. A window over these few
summary rows resolves each block's actual initial state, so no task has to read a file from the
beginning.

Tasks are vectorized over Arrow arrays of lines. The encoding must be ASCII-compatible.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.joins import BROADCAST_KEYS
from tallyshelf.operators.keys import DataError
from tallyshelf.session import checkpoint, clone_session

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = ["path", "block"]
_EMPTY_LINES = [b"", b"\r"]
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {"path": pa.string(), "block": pa.int64(), "header": pa.binary()}
    | dict.fromkeys(("opens", "stays", "never_leaves", "is_filled"), pa.bool_())
)

# Match lines that end inside quotes when starting outside and inside quotes, respectively. A quote
# opens a quoted field only at the start of that field.
_QUOTED, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_CELLS_THEN_QUOTE = f'(?:(?:"{_QUOTED}")?{_BARE},)*"{_QUOTED}'
_OPENS_QUOTE = rf"\A{_CELLS_THEN_QUOTE}\z"
_STAYS_IN_QUOTES = rf'\A{_QUOTED}(?:"{_BARE},{_CELLS_THEN_QUOTE})?\z'


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each ``line`` as bytes, with its file ``path``, file ``size`` and ``block`` offset."""
    return spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so file splits are stable across scans, even if executors are rescaled."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return clone_session(spark, {conf_key: str(min_partitions)})


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block, flagging whether it ``continues`` a record and ``has_header``.

    ``header`` holds the file's first non-empty record, or null if that record extends into the next
    block. Raises ``DataError`` if a file has an unclosed quote.
    """
    schema = "opens boolean, stays boolean, never_leaves boolean, is_filled boolean"
    schema = f"path string, block bigint, header binary, {schema}"
    blocks = lines.select(*_BLOCK_KEY, "line").mapInArrow(_summarize_batches, schema)

    # The quote state is the last one set unconditionally, inverted once per toggling block since.
    file_window = Window.partitionBy("path").orderBy("block")
    toggle_count = F.expr("count_if(opens AND NOT stays)").over(file_window)
    blocks = blocks.withColumn("odd", toggle_count % 2 == 1)
    base_state = F.last(F.expr("if(opens = stays, opens != odd, NULL)"), True).over(
        file_window
    )
    blocks = blocks.withColumn(
        "ends_inside", F.coalesce(base_state, F.lit(False)) != F.col("odd")
    )
    has_header = F.col("is_filled") & (F.count_if("is_filled").over(file_window) == 1)
    blocks = checkpoint(
        blocks.select(
            *_BLOCK_KEY,
            "never_leaves",
            "ends_inside",
            F.lag("ends_inside", 1, False).over(file_window).alias("continues"),
            F.isnull(F.lead("block").over(file_window)).alias("is_last"),
            has_header.alias("has_header"),
            F.when(has_header, F.col("header")).alias("header"),
        )
    )
    if (
        malformed_path := blocks.filter("is_last AND ends_inside")
        .agg(F.min("path"))
        .first()[0]
    ):
        raise DataError(f"{malformed_path}: bad_quoting")
    return blocks


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``record`` as bytes, with its ``path`` and an ``is_header`` flag.

    The lines must be read with a session from :func:`with_fixed_splits`. Only records that cross
    block boundaries are shuffled.
    """
    blocks = summarize_blocks(lines)
    num_buckets = blocks.count() // BROADCAST_KEYS + 1
    preceding = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_block = F.max(F.expr("if(continues AND never_leaves, NULL, block)")).over(
        preceding
    )
    blocks = blocks.withColumn("began", start_block)

    def assemble_blocks(df: DataFrame, crossing: bool) -> DataFrame:
        # Only a broadcast join preserves line order. Bucket the blocks to fit the broadcast limit.
        df = df.select(*_BLOCK_KEY, "continues", "has_header", "began")
        bucket = F.pmod(F.xxhash64(*_BLOCK_KEY), num_buckets)
        joined = (
            lines.join(F.broadcast(df.filter(bucket == n)), _BLOCK_KEY)
            for n in range(num_buckets)
        )
        schema = (
            "path string, block bigint, began bigint, record binary, is_header boolean"
        )
        return union_all(*joined).mapInArrow(
            partial(_assemble_batches, crossing), schema
        )

    fragments = assemble_blocks(
        blocks.filter("continues OR ends_inside"), crossing=True
    )
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(block, string(record) AS part))).part"
    )
    cross_block = fragments.groupBy("path", "began").agg(
        F.array_join(sorted_parts, "\n").cast("binary").alias("record"),
        F.max("is_header").alias("is_header"),
    )
    return (
        assemble_blocks(blocks, crossing=False)
        .drop("block")
        .union(cross_block)
        .drop("began")
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = []
    for block, slices in _blocks(batches):
        opens_quote = False
        stays_quoted = True
        always_quoted = True
        header_lines = []
        header = None
        for lines in slices:
            states = _ends_inside_quotes(lines)
            if header is None:
                for line, in_quotes in zip(map(bytes, lines), states[int(opens_quote)]):
                    if header_lines or line not in _EMPTY_LINES:
                        header_lines.append(line)
                    if header_lines and not in_quotes:
                        header = b"\n".join(header_lines)
                        break
            always_quoted &= bool(states[1].all())
            opens_quote, stays_quoted = states[
                [int(opens_quote), int(stays_quoted)], -1
            ].tolist()
        values = header, opens_quote, stays_quoted, always_quoted, bool(header_lines)
        summaries.append(block | dict(zip(_BLOCK_SUMMARY_SCHEMA.names[2:], values)))
    yield pa.RecordBatch.from_pylist(summaries, _BLOCK_SUMMARY_SCHEMA)


def _assemble_batches(
    crossing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's complete records or, if ``crossing``, its cross-block record fragments."""
    for block, slices in _blocks(batches):
        header_pending = block["has_header"]
        for records, start_block in _records(slices, block):
            if start_block is None:
                records = records.filter(
                    pc.invert(pc.is_in(records, pa.array(_EMPTY_LINES)))
                )
            if len(records) and crossing == (start_block is not None):
                keys = pa.scalar(block["path"]), *pa.array(
                    [block["block"], start_block], pa.int64()
                )
                is_header = np.arange(len(records)) < header_pending
                columns = [
                    *(pa.repeat(key, len(records)) for key in keys),
                    records,
                    is_header,
                ]
                yield pa.record_batch(
                    columns, [*_BLOCK_KEY, "began", "record", "is_header"]
                )
            header_pending &= not len(records)


def _records(
    slices: Iterable[pa.Array], block: dict
) -> Iterator[tuple[pa.Array, int | None]]:
    """Yield ``(records, start_block)`` pairs for a block.

    ``start_block`` is None for complete records. A fragment is yielded on its own, with the offset
    of the block where its record starts.
    """
    in_quotes, buffer = block["continues"], []
    start_block = block["began"] if in_quotes else None
    for lines in slices:
        states = _ends_inside_quotes(lines)[int(in_quotes)]
        in_quotes = states[-1]
        end_offsets = np.flatnonzero(~states) + 1 + sum(map(len, buffer))
        buffer.append(lines)
        if len(end_offsets):
            lines = pa.concat_arrays(buffer)
            records = _join_lines(lines, end_offsets)
            buffer = [lines[end_offsets[-1] :]]
            if start_block is not None:
                yield records[:1], start_block
                records, start_block = records[1:], None
            yield records, None
    if in_quotes:
        lines = pa.concat_arrays(buffer)
        yield _join_lines(lines, [len(lines)]), (
            block["block"] if start_block is None else start_block
        )


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group batches by block, yielding its metadata (all but ``line``) and slices of its lines."""

    def iter_slices() -> Iterator[tuple[dict, pa.Array]]:
        for batch in batches:
            changed = pc.or_(
                *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in _BLOCK_KEY)
            )
            for start, end in pairwise([0, *np.flatnonzero(changed) + 1, len(batch)]):
                (block,) = batch.drop_columns("line")[start : start + 1].to_pylist()
                yield block, batch["line"][start:end]

    return (
        (block, map(itemgetter(1), group))
        for block, group in groupby(iter_slices(), itemgetter(0))
    )


def _ends_inside_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, for both possible initial states.

    Row 0 assumes the first line starts outside quotes, and row 1 inside. Each line either preserves
    the quote state, toggles it, or sets it unconditionally.
    """
    opens_quote, stays_quoted = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in (_OPENS_QUOTE, _STAYS_IN_QUOTES)
    )
    parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_set = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_set < 0, [[False], [True]], (opens_quote != parity)[last_set])
        != parity
    )


def _join_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
    records = pa.ListArray.from_arrays(np.append(0, end_offsets), lines)
    return pc.binary_join(records, pa.scalar(b"\n", lines.type))
