"""Queries that run each corpus operator on a full table and return compact, auditable results.

Token ids and deduplicated texts are large, so these queries report their counts and checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.bpe import decode_documents, encode_documents
from tallyshelf.llm.frames import prepare_for_udf, sanitize_text
from tallyshelf.llm.licenses import fit_license_model, scan_licenses
from tallyshelf.llm.main_text import main_text
from tallyshelf.llm.near_duplicates import near_duplicate_components
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.quality import assess_quality
from tallyshelf.llm.repeats import find_repeats, remove_spans
from tallyshelf.llm.tables import read_documents, read_labels, read_pages
from tallyshelf.llm.token_files import read_token_files, write_token_files
from tallyshelf.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tallyshelf.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from tallyshelf.session import output_folder


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = encode_documents(read_documents(spark, data_dir), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    path = output_folder(spark, out_dir, "token_files")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), path, tokenizer, end_id=2)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer, end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = prepare_for_udf(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles into connected components."""
    components = near_duplicate_components(
        read_documents(spark, data_dir), shingle_words=4
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, outlier distance and filter decision."""
    return assess_quality(read_documents(spark, data_dir)).drop("text_key", "origin")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(documents, read_labels(spark, data_dir).filter(~held_out))
    scores = prepare_for_udf(documents).select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte count and a checksum of its deduplicated text."""
    repeats = find_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    deduplicated = remove_spans("document.text", "spans", whole_characters=False)
    n_bytes = F.octet_length(sanitize_text("document.text")).cast("bigint")
    return repeats.withColumns({"rest": deduplicated, "n_bytes": n_bytes}).select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families mentioned in each document and the matching paragraphs."""
    documents = read_documents(spark, data_dir)
    return scan_licenses(documents, fit_license_model(documents))
