"""Test encoding, token files and packing, using the tokenizers library as the reference."""

import hashlib
import json
import mmap
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyshelf.llm import queries
from tallyshelf.llm.bpe import (
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    merge_chunk_ids,
)
from tallyshelf.llm.elias_fano import EliasFano, encode_ascending
from tallyshelf.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tallyshelf.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyshelf.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER, Encoder
from tests.helpers import create_df, collect_rows, values
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
    get_tokenizer_path,
)

WORDS = get_tokenizer_path(WORD_TOKENIZER)
BYTES = get_tokenizer_path(BYTE_TOKENIZER)


def encode_with_library(definition: str, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encoded = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def encode_with_tokenizer_file(tokenizer_path: str, rows) -> list[list[int]]:
    return encode_with_library(
        Path(tokenizer_path).read_text("utf-8"), (text for _, text in rows)
    )


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_into_chunks(text: str, chunk_bytes: int) -> list[bytes]:
    data = text.encode()
    return [
        data[start:end]
        for start, end in pairwise(find_chunk_boundaries(data, chunk_bytes))
    ]


@pytest.fixture(params=["words", "bytes", "prefix space"])
def definition(request) -> str:
    """Return tokenizer JSON. With "prefix space", splitting before punctuation changes the IDs."""
    config = json.loads(
        Path(WORDS if request.param == "words" else BYTES).read_text("utf-8")
    )
    if request.param == "prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return json.dumps(config)


def test_encoder_matches_library_for_edge_cases(definition):
    texts = ["", *generate_edge_case_texts(4000, 30)]
    encoder = Encoder(definition)
    for batch in (texts[:2000], texts[1000:]):
        encoded = encoder.encode([text.encode() for text in batch])
        ids = [np.frombuffer(buffer, encoder.dtype).tolist() for buffer in encoded]
        assert ids == encode_with_library(definition, batch)


def test_chunked_encoding_of_long_texts_matches_library(definition, monkeypatch):
    monkeypatch.setattr("tallyshelf.llm.tokenizer._BYTES_AT_ONCE", 300)
    texts = ["", generate_prose(1, 900), *generate_edge_case_texts(20, 900), "x" * 900]
    encoder = Encoder(definition)
    encoded = encoder.encode([text.encode() for text in texts])
    ids = [np.frombuffer(buffer, encoder.dtype).tolist() for buffer in encoded]
    assert ids == encode_with_library(definition, texts)


def test_merged_chunk_ids_match_full_text_encoding(definition):
    cjk_text = "".join(random.Random(1).choices("漢字かな交じり文", k=900))
    texts = [
        *generate_edge_case_texts(300, 600),
        generate_prose(1, 3000),
        cjk_text,
        " " * 2000 + "x",
    ]
    encoder = Encoder(definition)
    chunked_texts = [split_into_chunks(text, 256) for text in texts]
    unique_chunks = list({chunk for chunks in chunked_texts for chunk in chunks})
    merged = merge_chunk_ids(
        chunked_texts, dict(zip(unique_chunks, encoder.encode(unique_chunks))), encoder
    )
    assert len(unique_chunks) > 2 * len(texts)
    ids = [np.frombuffer(buffer, encoder.dtype).tolist() for buffer in merged]
    assert ids == encode_with_library(definition, texts)


def test_merging_prose_chunks_reencodes_only_small_windows(monkeypatch):
    encoder = Encoder(Path(WORDS).read_text("utf-8"))
    chunks = split_into_chunks(generate_prose(2, 5000), 512)
    ids_by_chunk = dict(zip(chunks, encoder.encode(chunks)))
    reencoded_texts = []
    original_encode = encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda texts: reencoded_texts.extend(texts) or original_encode(texts),
    )
    merge_chunk_ids([chunks], ids_by_chunk, encoder)
    assert reencoded_texts and max(map(len, reencoded_texts)) < 200


def test_chunk_boundaries_are_stable_when_text_is_shifted():
    passage = generate_prose(3, 2000)
    original_chunks = split_into_chunks(passage, 512)
    shifted_chunks = split_into_chunks(f"{generate_prose(4, 37)} {passage}", 512)
    assert len(set(original_chunks) - set(shifted_chunks)) <= 2


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_encodes_and_decodes_edge_case_rows(spark, file):
    passage = generate_prose(5, 1500)
    rows = [
        *make_edge_case_documents(),
        *((n, f"{generate_prose(n, 20 + n)} {passage}") for n in range(20)),
    ]
    rows += enumerate(generate_edge_case_texts(30, 900), 100)
    result_df = decode_documents(
        encode_documents(create_documents_df(spark, rows), file), file
    ).cache()
    ids = encode_with_tokenizer_file(file, rows)
    texts = Tokenizer.from_file(file).decode_batch(ids, skip_special_tokens=False)
    expected = zip((doc_id for doc_id, _ in rows), ids, texts)
    assert values(result_df, "doc_id", "ids", "text") == sort_rows(expected)
    chunk_counts = values(
        result_df.filter("doc_id BETWEEN 0 AND 19"), "n_chunks", "n_shared_chunks"
    )
    assert all(n_shared >= n_chunks - 3 > 0 for n_chunks, n_shared in chunk_counts)


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = create_df(spark, "ids array<int>, text int", [(None, 1), ([], 2)])
    for tokenizer_path in (WORDS, BYTES):
        assert values(decode_documents(encoded_df, tokenizer_path), "text") == [
            ("",),
            ("",),
        ]


def test_sample_corpus_round_trip_matches_library(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokenizer = Tokenizer.from_file(WORDS)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(rows, encode_with_tokenizer_file(WORDS, rows))
    ]
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert values(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.integers(0, 2**64 - 1) | strategies.integers(0, 300), max_size=300
    )
)
def test_elias_fano_round_trips_all_values(numbers):
    encoded = EliasFano(encode_ascending(np.array(sorted(numbers), np.uint64)))
    assert encoded.take(np.arange(len(encoded))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    encoded = encode_ascending(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.6
    assert np.array_equal(EliasFano(encoded).take(np.arange(10_000)), offsets)
    with pytest.raises(IndexError):
        EliasFano(encoded).take([10_000])
    with pytest.raises(ValueError, match="ascending"):
        encode_ascending(offsets[::-1])


def test_token_files_round_trip_edge_case_rows_in_order(spark, out_dir):
    rows = [
        *make_edge_case_documents(),
        *((n, generate_prose(n, 150)) for n in range(150)),
    ]
    small_file_options = {"file_bytes": 4000, "shelf_ranges": 3}
    write_token_files(
        create_documents_df(spark, rows), out_dir, WORDS, end_id=2, **small_file_options
    )
    actual = values(
        read_token_files(spark, out_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, token_counts, doc_ids, ids = zip(*actual)
    expected = [
        pack_token_ids([*token_ids, 2])
        for token_ids in encode_with_tokenizer_file(WORDS, rows)
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        zip((doc_id for doc_id, _ in rows), expected)
    )
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]

    mmap_ids = []
    for path in Path(out_dir).glob("shelf=*/part-*"):
        with path.open("rb") as stream:
            token_file = TokenFile(
                mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ)
            )
        assert path.parent.name == f"shelf={token_file.range // 3}"
        mmap_ids += [pack_token_ids(token_file[i]) for i in range(len(token_file))]
    assert sorted(mmap_ids) == sorted(expected)


def test_sample_corpus_token_files_match_library(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    encoded_docs = [
        [*token_ids, 2] for token_ids in encode_with_tokenizer_file(WORDS, rows)
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert values(queries.token_file_contents(spark, sample_dir)) == [
        (doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for (doc_id, _), start, token_ids in zip(rows, starts, encoded_docs)
    ]


def test_each_placement_minimises_the_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    def get_fill_levels() -> list[int]:
        return [sum(part.length for part in window) for window in packer.windows]

    packer = SumOfSquaresPacker(20)
    rng = random.Random(0)
    for item in range(400):
        length, levels_before = rng.randint(1, 20), [*get_fill_levels(), 0]
        candidates = [
            [*levels_before[:n], level + length, *levels_before[n + 1 :]]
            for n, level in enumerate(levels_before)
            if level + length <= 20
        ]
        packer.place(item, length)
        assert sum_of_squares(get_fill_levels()) == min(map(sum_of_squares, candidates))


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("fill_up", [True, False])
def test_packs_each_token_exactly_once_for_edge_cases(spark, fill_up):
    rows = [
        *make_edge_case_documents(),
        *((n, generate_prose(n, 3 + n % 70)) for n in range(600)),
        *[(5000, "hot")] * 200,
    ]
    options = {"end_id": 1, "capacity": 256, "fill_up": fill_up, "shard_bytes": 200_000}
    pieces = collect_rows(
        pack_documents(create_documents_df(spark, rows), BYTES, **options)
    )
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ) == Counter(
        (doc_id, len(ids) + 1, pos, token)
        for (doc_id, _), ids in zip(rows, encode_with_tokenizer_file(BYTES, rows))
        for pos, token in enumerate([*ids, 1])
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 256
    if fill_up:
        assert sum(length < 256 for length in lengths) <= 3
    else:
        assert all(piece["start"] % 256 == 0 for piece in pieces)
        assert sum(lengths) > 0.93 * 256 * len(lengths)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [
        (1, 2, 1, pack_token_ids([7])),
        (1, 0, 2, pack_token_ids([5, 6])),
        (2, 0, 4, pack_token_ids([1, 2, 3, 4])),
    ]
    pieces = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", pieces
    )
    assert values(assemble_sequences(pieces, pad_id=300, capacity=6)) == [
        (1, pack_token_ids([5, 6, 7, 300, 300, 300]), 3, [0, 2]),
        (2, pack_token_ids([1, 2, 3, 4]), 4, [0]),
    ]


def test_packs_sample_corpus_into_minimum_number_of_sequences(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: [*token_ids, 1]
        for (doc_id, _), token_ids in zip(rows, encode_with_tokenizer_file(BYTES, rows))
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            pack_token_ids(token_ids[start : start + piece["length"]])
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(get_sequence_lengths(pieces)) == -(-sum(packed_counts.values()) // 2048)


def test_empty_input_returns_no_tokens(spark, out_dir):
    empty_df = create_documents_df(spark, [])
    write_token_files(empty_df, out_dir, WORDS, end_id=2)
    assert read_token_files(spark, out_dir).isEmpty()
    assert decode_documents(encode_documents(empty_df, WORDS), WORDS).isEmpty()
    assert pack_documents(empty_df, BYTES, end_id=1).isEmpty()
