"""Detect licences by classifying each paragraph and checking predictions against templates.

The scan uses only built-in Spark functions. The model is embedded in the query plan as a literal
whose size is fixed by the known notices, so classification needs no shuffle or Python UDF.
"""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.frames import hash_fraction, repartition_if_small, sanitize_text
from tallyshelf.llm.license_model import (
    OOV_TOKEN,
    UNKNOWN,
    LicenseModel,
    train_license_model,
)
from tallyshelf.llm.license_notices import ALL_RIGHTS_RESERVED

SAMPLE_PARAGRAPHS = 1000
EXAMPLE_CHARACTERS = 10_000
MIN_MATCH = 0.5

# A line break ends a paragraph unless the next line starts in lower case after any comment marker.
_PARAGRAPH_BREAK = r"\n(?![ \t#*/]*+\p{Ll})"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_LOOKUP_BUCKETS = 1024


def fit_license_model(
    documents: DataFrame,
    *,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    example_characters: int = EXAMPLE_CHARACTERS,
) -> LicenseModel:
    """Train on the known notices, with up to ``sample_paragraphs`` corpus paragraphs as negatives.

    Only paragraphs of at most ``example_characters`` are sampled, which bounds the size of the
    collected sample; scans still read paragraphs of any length. If ``documents`` is empty, only the
    built-in negative examples are used.
    """
    fraction = sample_paragraphs / max(documents.count(), 1)
    texts = documents.select(sanitize_text().alias("text")).filter(
        hash_fraction("text") < fraction
    )
    paragraphs = texts.select(
        F.explode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph")
    )
    paragraphs = paragraphs.filter(
        F.length("paragraph") <= example_characters
    ).distinct()
    sample = (
        paragraphs.orderBy(F.xxhash64("paragraph")).limit(sample_paragraphs).collect()
    )
    return train_license_model([paragraph for paragraph, in sample])


def detect_licenses(
    model: LicenseModel, text: ColumnOrName = "text", *, min_match: float = MIN_MATCH
) -> Column:
    """Return an array of findings, one per paragraph classified as a licence family.

    Each finding has the zero-based ``paragraph`` index, the ``family``, its calibrated
    ``probability`` and a ``template_match``: the largest fraction of any of the family's templates
    found in the paragraph, weighted by n-gram rarity. It is ``confirmed`` if that fraction is at
    least ``min_match``. Ties go to the first class in the model's order, so ``unknown`` takes
    precedence over any family.
    """
    weights = constant_array(model.weights.round(4).tolist(), "array<double>")
    bias = constant_array(model.bias.tolist(), "double")
    families = constant_array(model.families, "string")
    templates = constant_array(model.templates, "array<array<int>>")
    rarity = constant_array(model.rarity.tolist(), "double")

    def sum_rarity(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda acc, gram: acc + rarity[gram])

    def classify(grams: Column, index: Column) -> Column:
        logits = F.aggregate(
            grams,
            bias,
            lambda acc, gram: F.zip_with(acc, weights[gram], lambda a, b: a + b),
        )
        return F.struct(
            index.alias("number"), grams.alias("grams"), logits.alias("logits")
        )

    def build_finding(paragraph: Column) -> Column:
        max_logit = F.array_max(paragraph.logits)
        label = (F.array_position(paragraph.logits, max_logit) - 1).cast("int")
        sum_exp = F.aggregate(
            paragraph.logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        match = F.array_max(
            F.transform(
                templates[label],
                lambda template: sum_rarity(
                    F.array_intersect(template, paragraph.grams)
                )
                / sum_rarity(template),
            )
        )
        return F.struct(
            paragraph.number.alias("paragraph"),
            families[label].alias("family"),
            (1 / sum_exp).alias("probability"),
            match.alias("template_match"),
            (match >= min_match).alias("confirmed"),
        )

    words = F.transform(F.split(sanitize_text(text), _PARAGRAPH_BREAK), _words)
    classified = F.transform(
        F.transform(words, lambda x: _lookup_ngrams(x, model)), classify
    )
    predicted = F.filter(classified, lambda x: x.logits[0] < F.array_max(x.logits))
    return F.transform(predicted, build_finding)


def scan_licenses(
    documents: DataFrame, model: LicenseModel, *, min_match: float = MIN_MATCH
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability``, ``licenses`` and ``findings`` for each row.

    ``licenses`` lists the confirmed families from :func:`detect_licenses`. ``license`` is the first
    of them in the text, since a licence names itself before any others it refers to, except that
    any grant takes precedence over a reservation of rights. ``probability`` refers to ``license``.
    If no family is confirmed, as with null or empty text, they are ``unknown`` for ``license`` and
    null for ``probability``.

    Each row is scanned independently and in full, including duplicates and rows with a null id.
    Extra columns are ignored regardless of name. Empty input produces an empty result.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    scanned = texts.select(
        "doc_id", detect_licenses(model, min_match=min_match).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    grants = F.filter(confirmed, lambda finding: finding.family != ALL_RIGHTS_RESERVED)
    primary = F.coalesce(F.get(grants, 0), F.get(confirmed, 0))
    return scanned.select(
        "doc_id",
        F.coalesce(primary.family, F.lit(UNKNOWN)).alias("license"),
        primary.probability.alias("probability"),
        F.array_sort(F.array_distinct(confirmed.family)).alias("licenses"),
        "findings",
    )


def _words(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(normalized, _WORD_SEPARATOR), "")


def _lookup_ngrams(words: Column, model: LicenseModel) -> Column:
    """Return the distinct model row indices of a paragraph's unigrams and bigrams.

    Spark map lookups are linear scans, so the n-grams are bucketed into many small maps by CRC32.
    """
    buckets = [{} for _ in range(_LOOKUP_BUCKETS)]
    for gram, gram_id in model.grams.items():
        buckets[zlib.crc32(gram.encode()) % _LOOKUP_BUCKETS][gram] = gram_id
    lookup_table = constant_array(buckets, "map<string,int>")

    def lookup_id(gram: Column) -> Column:
        return F.try_element_at(lookup_table[F.crc32(gram) % _LOOKUP_BUCKETS], gram)

    def add_bigrams(word_ids: Column) -> Column:
        def token_at(pos: Column) -> Column:
            is_oov = F.isnull(F.get(word_ids, pos)) & F.isnotnull(F.get(words, pos))
            return F.when(is_oov, OOV_TOKEN).otherwise(F.get(words, pos))

        def bigram_at(pos: Column) -> Column:
            return lookup_id(F.concat(token_at(pos), F.lit(" "), token_at(pos + 1)))

        def grams_at(word_id: Column, pos: Column) -> Column:
            return F.when(
                word_id.isNotNull(),
                F.array(word_id, bigram_at(pos - 1), bigram_at(pos)),
            )

        return F.flatten(F.array_compact(F.transform(word_ids, grams_at)))

    gram_ids = F.transform(F.array(F.transform(words, lookup_id)), add_bigrams)[0]
    return F.array_distinct(F.array_compact(gram_ids))
