"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes
the full output of the previous stage. All but the last preserve the ``documents`` schema and any
extra columns, regardless of name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.llm.frames import materialize
from tallyshelf.llm.near_duplicates import drop_near_duplicates
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.quality import drop_low_quality
from tallyshelf.llm.repeats import remove_repeats
from tallyshelf.llm.tables import read_documents, read_labels
from tallyshelf.llm.tokenizer import BYTE_TOKENIZER, tokenizer_path
from tallyshelf.llm.toxicity import drop_toxic, fit_toxicity
from tallyshelf.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the corpus's labelled documents.

    Each row is scored independently on its full text. Rows with null or empty text are kept.
    """
    return drop_toxic(
        docs, fit_toxicity(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their source.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and long texts
    are not truncated.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps the row with the smallest id (nulls last), and duplicate rows collapse to one.
    Null and empty texts never match, and long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier in the corpus.

    Every row is kept with its remaining text. Texts of any length are searched in full.
    """
    return remove_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens.

    Every row is packed. Null or empty text yields only the end token, and long text is split into
    multiple pieces.
    """
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=1)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)


if __name__ == "__main__":
    main()
