"""BPE encoding and decoding. Text shared between documents is encoded only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs.
Documents are partitioned into size-bounded buckets (the ``bundle`` column). Of the buckets that
contain a chunk, one encodes it and sends the token ids to the others. A chunk boundary may fall
inside a word, so each boundary is then re-encoded over a window that grows until both of its ends
exactly match the chunks' token ids.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyshelf.llm.arrays import (
    SLICE_BYTES,
    SaltedPartitioner,
    slice_by_size,
    lengths_to_offsets,
    slice_text_batches,
)
from tallyshelf.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    compute_bucket_count,
    estimate_total_bytes,
)
from tallyshelf.llm.hashing import rolling_hashes
from tallyshelf.llm.tokenizer import WORD_START, Encoder, SharedTokenizer

CHUNK_BYTES = 512

_HASH_WINDOW_BYTES = 16
_INITIAL_WINDOW_RADIUS = 16
_BUCKET_BYTES = 4 << 20


class Repair(NamedTuple):
    """``ids`` replaces the last ``left`` and first ``right`` bytes of adjacent chunks' ids."""

    left: int
    right: int
    ids: bytes


def encode_documents(
    documents_df: DataFrame, tokenizer_file: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, the token ``ids`` of its full text, and chunk counts.

    Of a document's ``n_chunks``, ``n_shared_chunks`` also occur elsewhere in the corpus. Every
    input row produces one output row, including duplicates and rows with a null id. Null or empty
    text has no token ids, and long text is not truncated. Extra columns are ignored regardless of
    name, and empty input produces empty output.
    """
    shared_tokenizer = SharedTokenizer(documents_df.sparkSession, tokenizer_file)
    num_buckets = compute_bucket_count(
        documents_df, estimate_total_bytes(documents_df, "text"), _BUCKET_BYTES
    )
    texts_df = select_keyed_texts(documents_df).withColumn(
        "row_hash", F.xxhash64(*DOCUMENT_KEY)
    )
    buckets = texts_df.mapInArrow(
        lambda batches: _bucket_documents(batches, num_buckets, chunk_bytes),
        "bundle bigint, doc_id bigint, compressed binary, cuts array<bigint>",
    ).groupBy("bundle")

    # A chunk has one row per bucket that contains it, regardless of how many documents do.
    digest_window = Window.partitionBy("digest")
    chunk_refs_df = buckets.applyInArrow(
        _list_chunk_digests, "bundle bigint, digest binary"
    ).withColumns(
        {
            "owner": F.min_by("bundle", F.xxhash64("digest", "bundle")).over(
                digest_window
            ),
            "holders": F.count("*").over(digest_window),
        }
    )
    shared_chunks_df = buckets.cogroup(
        chunk_refs_df.filter("holders > 1").groupBy("owner")
    ).applyInArrow(
        lambda bundle, requests: _encode_shared_chunks(
            bundle, requests, shared_tokenizer.encoder()
        ),
        "bundle bigint, digest binary, ids binary",
    )
    return buckets.cogroup(shared_chunks_df.groupBy("bundle")).applyInArrow(
        lambda bundle, shared_chunks: _assemble_documents(
            bundle, shared_chunks, shared_tokenizer.encoder()
        ),
        "doc_id bigint, ids array<int>, n_chunks bigint, n_shared_chunks bigint",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, keeping special tokens.

    Null or empty ``ids`` decode to an empty string. An existing ``text`` column is replaced.
    """
    shared_tokenizer = SharedTokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer.tokenizer()
        vocab = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(4 * lengths.astype(np.int64), SLICE_BYTES):
                ids = batch["ids"][row_slice]
                if tokenizer.decoder is None:
                    # Without a decoder, the tokenizer library joins tokens with spaces.
                    tokens = vocab.take(ids.flatten())
                    tokens = pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths[row_slice]), tokens
                    )
                    texts = pc.binary_join(tokens, " ")
                else:
                    id_lists = [row_ids or [] for row_ids in ids.to_pylist()]
                    texts = pa.array(
                        tokenizer.decode_batch(id_lists, skip_special_tokens=False)
                    )
                yield batch[row_slice].append_column("text", texts)

    encoded_df = encoded_df.drop("text")
    return encoded_df.mapInArrow(
        decode_batches, encoded_df.withColumn("text", F.lit(None).cast("string")).schema
    )


def find_chunk_boundaries(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Return content-defined boundaries, including 0 and ``len(text)``. No character is split."""
    data = np.frombuffer(text, np.uint8)
    min_chunk_bytes = chunk_bytes // 4
    hashes = rolling_hashes(data[:-1], _HASH_WINDOW_BYTES)
    candidates = (
        np.flatnonzero(hashes < (1 << 64) // (chunk_bytes - min_chunk_bytes))
        + _HASH_WINDOW_BYTES
    )
    boundaries = [0]
    for offset in candidates[(data[candidates] & 0xC0) != 0x80].tolist():
        if boundaries[-1] + min_chunk_bytes <= offset <= len(text) - min_chunk_bytes:
            boundaries.append(offset)
    return [*boundaries, len(text)]


def merge_chunk_ids(
    documents: Sequence[Sequence[bytes]],
    ids_by_chunk: dict[bytes, bytes],
    encoder: Encoder,
) -> list[bytes]:
    """Merge per-chunk token ids into the token ids of each document.

    If a boundary cannot be repaired within its two chunks, the entire document is re-encoded.
    """
    chunk_pairs = {pair for chunks in documents for pair in pairwise(chunks)}
    repairs = _repair_boundaries(chunk_pairs, ids_by_chunk, encoder)
    merged_ids = [b""] * len(documents)
    unrepaired_indices = []
    for doc_index, chunks in enumerate(documents):
        doc_repairs = [repairs.get(pair) for pair in pairwise(chunks)]
        if None in doc_repairs:
            unrepaired_indices.append(doc_index)
            continue
        parts, start = [], 0
        for chunk, repair in zip(chunks, [*doc_repairs, Repair(0, 0, b"")]):
            chunk_ids = ids_by_chunk[chunk]
            parts += chunk_ids[start : len(chunk_ids) - repair.left], repair.ids
            start = repair.right
        merged_ids[doc_index] = b"".join(parts)
    fallback_ids = encoder.encode(
        [b"".join(documents[doc_index]) for doc_index in unrepaired_indices]
    )
    for doc_index, ids in zip(unrepaired_indices, fallback_ids):
        merged_ids[doc_index] = ids
    return merged_ids


def _repair_boundaries(
    chunk_pairs: set[tuple[bytes, bytes]],
    ids_by_chunk: dict[bytes, bytes],
    encoder: Encoder,
) -> dict[tuple[bytes, bytes], Repair]:
    """Re-encode boundaries in word-aligned windows, limited to half of each chunk to avoid overlap."""
    repairs, radius, id_bytes = {}, _INITIAL_WINDOW_RADIUS, encoder.dtype.itemsize
    while chunk_pairs:
        windows = {}
        for left, right in chunk_pairs:
            start = WORD_START.search(left, max(len(left) - radius, len(left) // 2))
            end = WORD_START.search(right, radius // 2, len(right) // 2)
            if start and end:
                windows[left, right] = left[start.start() :], right[: end.start()]
        texts = [
            text
            for tail, head in windows.values()
            for text in (tail, head, tail + head)
        ]
        ids = encoder.encode(texts)
        for (left, right), tail, head, combined in zip(
            windows, ids[::3], ids[1::3], ids[2::3]
        ):
            is_aligned = ids_by_chunk[left].endswith(tail) and ids_by_chunk[
                right
            ].startswith(head)
            if (
                is_aligned
                and combined[:id_bytes] == tail[:id_bytes]
                and combined[-id_bytes:] == head[-id_bytes:]
            ):
                repairs[left, right] = Repair(len(tail), len(head), combined)
        chunk_pairs = {
            pair
            for pair in chunk_pairs
            if pair not in repairs and radius < max(map(len, pair))
        }
        radius *= 2
    return repairs


def _bucket_documents(
    batches: Iterator[pa.RecordBatch], num_buckets: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Bucket and compress texts for a single shuffle, whose output all later steps reuse."""
    partitioner = SaltedPartitioner(num_buckets)
    codec = pa.Codec("zstd")
    for batch, texts in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "bundle": [
                    partitioner.pile(row_hash)
                    for row_hash in batch["row_hash"].to_pylist()
                ],
                "doc_id": batch["doc_id"],
                "compressed": [codec.compress(text, asbytes=True) for text in texts],
                "cuts": [find_chunk_boundaries(text, chunk_bytes) for text in texts],
            }
        )


def _chunk_documents(bundle: pa.Table) -> list[list[bytes]]:
    codec, documents = pa.Codec("zstd"), []
    for compressed, boundaries in zip(
        bundle["compressed"].to_pylist(), bundle["cuts"].to_pylist()
    ):
        text = codec.decompress(compressed, boundaries[-1], asbytes=True)
        documents.append([text[start:end] for start, end in pairwise(boundaries)])
    return documents


def _index_chunks_by_digest(documents: list[list[bytes]]) -> dict[bytes, bytes]:
    return {xxh3_128_digest(chunk): chunk for chunk in chain.from_iterable(documents)}


def _list_chunk_digests(bundle: pa.Table) -> pa.Table:
    digests = list(_index_chunks_by_digest(_chunk_documents(bundle)))
    return pa.table(
        {"bundle": pa.repeat(bundle["bundle"][0], len(digests)), "digest": digests}
    )


def _encode_shared_chunks(
    bundle: pa.Table, requests: pa.Table, encoder: Encoder
) -> pa.Table:
    chunks_by_digest = _index_chunks_by_digest(_chunk_documents(bundle))
    digests = requests["digest"].combine_chunks().dictionary_encode()
    ids = encoder.encode(
        [chunks_by_digest[digest] for digest in digests.dictionary.to_pylist()]
    )
    shared_chunks = requests.select(["bundle", "digest"])
    return shared_chunks.append_column(
        "ids", pa.array(ids, pa.binary()).take(digests.indices)
    )


def _assemble_documents(
    bundle: pa.Table, shared_chunks: pa.Table, encoder: Encoder
) -> pa.Table:
    documents = _chunk_documents(bundle)
    chunks_by_digest = _index_chunks_by_digest(documents)
    ids_by_chunk = {
        chunks_by_digest[row["digest"]]: row["ids"] for row in shared_chunks.to_pylist()
    }
    chunk_counts = Counter(chain(ids_by_chunk, *documents))
    local_chunks = [chunk for chunk in chunk_counts if chunk not in ids_by_chunk]
    ids_by_chunk.update(zip(local_chunks, encoder.encode(local_chunks)))

    merged_ids = merge_chunk_ids(documents, ids_by_chunk, encoder)
    ids = np.frombuffer(b"".join(merged_ids), encoder.dtype).astype(np.int32)
    offsets = lengths_to_offsets(
        [len(packed) // encoder.dtype.itemsize for packed in merged_ids]
    )
    shared_counts = [
        sum(chunk_counts[chunk] > 1 for chunk in document) for document in documents
    ]
    return pa.table(
        {
            "doc_id": bundle["doc_id"],
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "n_chunks": pa.array(map(len, documents), pa.int64()),
            "n_shared_chunks": pa.array(shared_counts, pa.int64()),
        }
    )
