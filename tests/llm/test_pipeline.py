"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyshelf.llm.tokenizer import BYTE_TOKENIZER
from tests.helpers import create_df, values
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_toxic_text,
    make_edge_case_documents,
    generate_prose,
    get_tokenizer_path,
)


def write_input_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_prose(n, 60 + n) for n in range(200)}
    toxic_docs = {n: generate_toxic_text(n, 80) for n in range(200, 260)}
    repeated_passage = clean_docs[199][:400]
    dirty_docs = {
        300: " | ".join(generate_prose(300, 100).split()),
        301: replace_random_words(clean_docs[198], 1, 1),
        302: clean_docs[197],
        303: f"{generate_prose(303, 150)}[{repeated_passage}]",
    }
    labels = [(n, int(n in toxic_docs)) for n in [*range(150), *range(200, 250)]]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*(clean_docs | toxic_docs | dirty_docs).items(), *make_edge_case_documents()],
        labels,
    )

    pieces_df = corpus_pipeline.run(spark, data_dir)
    ids_by_doc = defaultdict(list)
    for doc_id, doc_tokens, _, piece_ids in values(
        pieces_df, "doc_id", "doc_tokens", "start", "ids"
    ):
        ids_by_doc[doc_id, doc_tokens] += np.frombuffer(piece_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    decoded_docs = {
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in ids_by_doc.items()
    }
    valid_edge_cases = {
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if len((text or "").split()) >= 20
    }
    assert decoded_docs == {
        *clean_docs.items(),
        (303, f"{generate_prose(303, 150)}[]"),
        *valid_edge_cases,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
