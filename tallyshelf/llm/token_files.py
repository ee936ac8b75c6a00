"""Store a corpus as binary files of token ids, with Elias-Fano encoded document boundaries.

Documents are range-partitioned by ``doc_id``, and each range is written as one or more files::

    header | all ids, little-endian, 2 or 4 bytes each | boundaries | doc ids | line feed

Boundaries and doc ids together take about two bytes per document instead of sixteen. A trainer can
memory-map a file and fetch any document with :class:`TokenFile`. ``_index.json`` is written last
and records each range's global token offset. Adjacent ranges share a ``shelf=N`` partition
directory, which limits directories to a few thousand entries regardless of corpus size.

I/O uses Spark's built-in writer and reader, so any file system is supported and task retries leave
no orphaned files. The text writer is used because it writes bytes unchanged, which explains the
trailing line feed and the file extension.
"""

import json
import struct
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    slice_by_size,
    lengths_to_offsets,
    slice_text_batches,
)
from tallyshelf.llm.elias_fano import EliasFano, encode_ascending
from tallyshelf.llm.frames import (
    limit_arrow_batch_size,
    document_key,
    sanitize_text,
    estimate_total_bytes,
)
from tallyshelf.llm.tokenizer import Encoder, SharedTokenizer
from tallyshelf.sinks.files import Folder

FILE_BYTES = 8 << 20
RANGES_PER_DIRECTORY = 256

_MAGIC = b"TOKENS01"
# Header fields: magic bytes, range id, token count, token offset within the range, first doc id,
# bytes per token id, and size of the encoded boundaries in bytes.
_HEADER = ">8sQQQqII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX_FILENAME = "_index.json"
_RANGE_BYTES = 96 << 20
_MAX_RANGES = 1 << 20
_DOCUMENTS_PER_FILE = 100_000


class TokenFile:
    """Random access to the documents in a token file, backed by bytes or a memory map."""

    def __init__(self, content: bytes | memoryview):
        header = struct.unpack_from(_HEADER, content)
        magic, self.range, n_tokens, self.start, self._first_id, width, bounds_len = (
            header
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file.")
        self.ids = np.frombuffer(content, f"<u{width}", n_tokens, _HEADER_BYTES)
        tail = memoryview(content)[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = EliasFano(tail[:bounds_len])
        self._doc_ids = EliasFano(tail[bounds_len:])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        start, end = self.boundaries.take([number, number + 1])
        return self.ids[start:end]

    def doc_ids(self) -> list[int | None]:
        deltas = self._doc_ids.take(np.arange(len(self._doc_ids))).tolist()
        return [self._first_id + delta for delta in deltas] + [None] * (
            len(self) - len(deltas)
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    file_bytes: int = FILE_BYTES,
    shelf_ranges: int = RANGES_PER_DIRECTORY,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by text hash.
    Duplicate rows are preserved. Null or empty text is encoded as just ``end_id``, and a very long
    text makes its file exceed ``file_bytes``. Empty input produces an index with no ranges.
    Extra columns are ignored, regardless of their names.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    shared_tokenizer = SharedTokenizer(spark, tokenizer_file)
    target_ranges = -(-estimate_total_bytes(documents, "text") // _RANGE_BYTES)
    cores = spark.sparkContext.defaultParallelism
    n_ranges = min(cores * max(-(-target_ranges // cores), 1), _MAX_RANGES)
    range_sizes = spark.sparkContext.accumulator({}, _RangeSizeAccumulatorParam())

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = shared_tokenizer.encoder(), 0
        width = encoder.dtype.itemsize
        range_id = TaskContext.get().partitionId()
        for doc_ids, ids in _encode_file_batches(batches, encoder, end_id, file_bytes):
            content = _serialize_token_file(range_id, start, doc_ids, ids, width)
            yield pa.record_batch(
                {"shelf": [range_id // shelf_ranges], "content": [content]}
            )
            start += sum(map(len, ids)) // width
            range_sizes.add({range_id: start})

    order = [F.asc_nulls_last("doc_id"), "text_key"]
    # The last partitioning key, "origin", lets duplicates of one row be split across ranges.
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    texts = texts.withColumn("origin", F.spark_partition_id())
    texts = texts.repartitionByRange(n_ranges, *order, "origin").sortWithinPartitions(
        *order
    )
    files = texts.mapInArrow(encode_partition, "shelf bigint, content binary")
    files = files.select("shelf", F.col("content").cast("string"))
    files.write.options(maxRecordsPerFile=1, compression="none").partitionBy(
        "shelf"
    ).text(path)

    sizes = sorted(range_sizes.value.items())
    starts = accumulate((n_tokens for _, n_tokens in sizes), initial=0)
    index = {
        "range_starts": [
            [range_id, start] for (range_id, _), start in zip(sizes, starts)
        ]
    }
    Folder(spark, path).create(_INDEX_FILENAME, json.dumps(index))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and 32-bit little-endian ``ids``."""
    limit_arrow_batch_size(spark)
    index = json.loads(Folder(spark, path).read(_INDEX_FILENAME))
    range_starts = spark.sparkContext.broadcast(dict(index["range_starts"]))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            file = TokenFile(content.as_py())
            doc_ids = pa.array(file.doc_ids(), pa.int64())
            file_bounds = file.boundaries.take(np.arange(len(file) + 1)).astype(
                np.int64
            )
            for doc_slice in slice_by_size(np.diff(file_bounds), SLICE_BYTES):
                bounds = file_bounds[doc_slice.start : doc_slice.stop + 1]
                ids = binary_array(
                    file.ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": range_starts.value[file.range]
                        + file.start
                        + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": ids.cast(pa.binary()),
                    }
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _files(spark, path).mapInArrow(decode_partition, schema)


class _RangeSizeAccumulatorParam(AccumulatorParam):
    """Keep the latest size of each range, so that task retries are not double-counted."""

    def zero(self, value: dict[int, int]) -> dict[int, int]:
        return {}

    def addInPlace(
        self, sizes: dict[int, int], updates: dict[int, int]
    ) -> dict[int, int]:
        sizes.update(updates)
        return sizes


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, file_bytes: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    doc_ids, encoded, size = [], [], 0
    for batch, texts in slice_text_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode_ended(texts, end_id)
        ):
            doc_ids.append(doc_id)
            encoded.append(ids)
            size += len(ids)
            if size >= file_bytes or len(doc_ids) == _DOCUMENTS_PER_FILE:
                yield doc_ids, encoded
                doc_ids, encoded, size = [], [], 0
    if doc_ids:
        yield doc_ids, encoded


def _serialize_token_file(
    number: int,
    start: int,
    doc_ids: Sequence[int | None],
    ids: Sequence[bytes],
    width: int,
) -> bytes:
    bounds = lengths_to_offsets([len(doc_tokens) // width for doc_tokens in ids])
    encoded = encode_ascending(bounds)
    first_id = doc_ids[0] or 0
    deltas = np.array(
        [doc_id - first_id for doc_id in doc_ids if doc_id is not None], np.uint64
    )
    header = struct.pack(
        _HEADER, _MAGIC, number, bounds[-1], start, first_id, width, len(encoded)
    )
    return b"".join([header, *ids, encoded, encode_ascending(deltas)])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
