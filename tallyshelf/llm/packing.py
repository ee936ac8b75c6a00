"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) is online. It
counts the partially filled windows at each fill level and places each item to minimize the sum of
the squared counts. This keeps many gap sizes available, so windows tend to fill exactly.

The algorithm is sequential, so the corpus is hash-partitioned into bounded-size shards that are
packed in parallel. Each shard is then compacted by splitting its emptiest windows to fill the rest.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import SaltedPartitioner, slice_text_batches
from tallyshelf.llm.frames import DOCUMENT_KEY, select_keyed_texts, estimate_total_bytes
from tallyshelf.llm.tokenizer import SharedTokenizer

SHARD_BYTES = 8 << 20

_PIECES_SCHEMA = (
    "shard bigint, doc_id bigint, row_hash bigint, start bigint, doc_tokens bigint"
)
_PACKED_SCHEMA = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,
    sequence_id bigint, offset bigint"""


class Part(NamedTuple):
    """A slice of ``length`` tokens from the item at index ``item``, at offset ``skipped``."""

    item: int
    skipped: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer that assigns items to windows of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.windows: list[list[Part]] = []
        self._counts = np.zeros(capacity + 1, np.int64)
        self._at_level: defaultdict[int, list[list[Part]]] = defaultdict(list)

    def place(self, item: int, length: int) -> None:
        level = self._best_level(length)
        if level:
            window = self._at_level[level].pop()
            self._counts[level] -= 1
        else:
            self.windows.append(window := [])
        window.append(Part(item, 0, length))
        if level + length < self.capacity:
            self._at_level[level + length].append(window)
            self._counts[level + length] += 1

    def _best_level(self, length: int) -> int:
        """Return the lowest-cost fill level, the fullest on ties. Level 0 opens a new window."""
        source_counts = self._counts[: self.capacity - length + 1]
        target_counts = self._counts[length:]
        increase = 2 * target_counts + 1
        decrease = np.where(source_counts > 0, 2 * source_counts - 1, -np.inf)
        # Empty and full windows do not contribute to the sum of squares.
        increase[-1] = decrease[0] = 0
        return len(source_counts) - 1 - int(np.argmin((increase - decrease)[::-1]))


def compact_windows(windows: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Move tokens from the emptiest windows to the fullest until at most one is partly filled."""

    def free_space(window: list[Part]) -> int:
        return capacity - sum(part.length for part in window)

    unfilled = deque(sorted(filter(free_space, windows), key=free_space))
    while len(unfilled) > 1:
        target = unfilled.popleft()
        remaining = free_space(target)
        while remaining and unfilled:
            item, item_offset, length = unfilled[-1].pop()
            moved = min(length, remaining)
            target.append(Part(item, item_offset, moved))
            remaining -= moved
            if moved < length:
                unfilled[-1].append(Part(item, item_offset + moved, length - moved))
            elif not unfilled[-1]:
                unfilled.pop()
    return [window for window in windows if window]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    fill_up: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per document chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its token ``ids`` as little-endian 32-bit integers, its
    ``sequence_id`` and its ``offset`` in that sequence. Sequence ids are unique but not
    consecutive. Without ``fill_up``, only documents longer than a sequence are split; with it, each
    shard of about ``shard_bytes`` of text has at most one partially filled sequence.

    Every row is packed, including duplicates and rows with a null id. Null or empty text encodes to
    just ``end_id``, chunks of a very long text are spread across shards, and empty input produces
    empty output. Extra columns are ignored regardless of their names.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    num_shards = estimate_total_bytes(documents, "text") // shard_bytes + 1

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        partitioner = SaltedPartitioner(num_shards)
        itemsize = encoder.dtype.itemsize
        for batch, texts in slice_text_batches(batches):
            chunks = []
            for row, ids in enumerate(encoder.encode_ended(texts, end_id)):
                first_shard = partitioner.pile(batch["row_hash"][row].as_py())
                num_tokens = len(ids) // itemsize
                for i, start in enumerate(range(0, num_tokens, capacity)):
                    chunk = ids[start * itemsize : (start + capacity) * itemsize]
                    chunks.append(
                        (row, (first_shard + i) % num_shards, start, num_tokens, chunk)
                    )
            rows, shard, start, doc_tokens, ids = map(pa.array, zip(*chunks))
            key_columns = {
                name: batch[name].take(rows) for name in ("doc_id", "row_hash")
            }
            yield pa.record_batch(
                {
                    "shard": shard,
                    **key_columns,
                    "start": start,
                    "doc_tokens": doc_tokens,
                    "ids": ids,
                }
            )

    texts = select_keyed_texts(documents).withColumn(
        "row_hash", F.xxhash64(*DOCUMENT_KEY)
    )
    chunks = texts.mapInArrow(
        tokenize_and_chunk, f"{_PIECES_SCHEMA}, ids binary"
    ).groupBy("shard")
    return chunks.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, fill_up), _PACKED_SCHEMA
    )


def _pack_shard(chunks: pa.Table, capacity: int, fill_up: bool) -> pa.Table:
    chunks = chunks.sort_by([("row_hash", "ascending"), ("start", "ascending")])
    starts = chunks["start"].to_numpy()
    doc_tokens = chunks["doc_tokens"].to_numpy()
    lengths = np.minimum(doc_tokens - starts, capacity).tolist()
    packer = SumOfSquaresPacker(capacity)
    for item, length in enumerate(lengths):
        packer.place(item, length)
    windows = compact_windows(packer.windows, capacity) if fill_up else packer.windows

    buffers = chunks["ids"].to_pylist()
    dtype = f"<u{len(buffers[0]) // lengths[0]}"
    placements, ids = [], []
    for window_index, window in enumerate(windows):
        offset = 0
        for item, item_offset, length in window:
            placements.append((item, item_offset, length, window_index, offset))
            part_ids = np.frombuffer(buffers[item], dtype)[
                item_offset : item_offset + length
            ]
            ids.append(part_ids.astype("<u4").tobytes())
            offset += length
    item, item_offset, length, window_index, offset = np.array(placements).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(item),
            "start": starts[item] + item_offset,
            "length": length,
            "ids": ids,
            "doc_tokens": doc_tokens[item],
            "sequence_id": (chunks["shard"][0].as_py() << 32) + window_index,
            "offset": offset,
        }
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, the token ``ids``, the token count before padding and the chunk
    offsets. A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), "n_tokens", offsets)
