"""A Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Each row is one 64-bit word, and all bits for a value are set in the same word (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with an aggregation
and probed with a join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.joins import lookup

# Six bits per value and three values per word give a false positive rate of about 0.2%.
_BITS_PER_VALUE = 6
_VALUES_PER_WORD = 3


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter with columns ``word``, ``bits`` and ``words`` (the filter size)."""
    distinct_count = df.agg(F.approx_count_distinct(value_col)).first()[0]
    num_words = distinct_count // _VALUES_PER_WORD + 1
    by_word = df.groupBy(_word_index(value_col, num_words).alias("word"))
    bloom = by_word.agg(F.bit_or(_bit_mask(value_col)).alias("bits"))
    return bloom.withColumn("words", F.lit(num_words).cast("bigint"))


def with_membership(
    df: DataFrame, output_col: str, value_col: str, bloom: DataFrame
) -> DataFrame:
    """Add a Bloom filter membership flag, with rare false positives and no false negatives."""
    first_row = bloom.first()
    probes = df.withColumn(
        "word", _word_index(value_col, first_row["words"] if first_row else 1)
    )
    joined = lookup(probes, bloom.select("word", "bits"), ["word"])
    missing_bits = _bit_mask(value_col).bitwiseAND(F.bitwise_not(F.zeroifnull("bits")))
    return joined.withColumn(output_col, missing_bits == 0).drop("word", "bits")


def _word_index(value_col: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(num_words))


def _bit_mask(value_col: str) -> Column:
    digest = F.xxhash64(value_col, F.lit("bits"))
    positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
