"""A blocked Bloom filter represented as a table, so it can be built, stored and probed in parallel at any size.

All bits for a key fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007), so building takes one aggregation and probing takes one join. At 16 bits per key, the false positive
rate is about 0.5%; there are no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null

KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


def build_filter(df: DataFrame, key_col: str, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for `capacity` keys, with columns `words` (length), `word` (index) and `bits`."""
    hashed_df = _add_word_and_mask(
        filter_not_null(df, key_col).withColumn(
            "words", F.lit(capacity // KEYS_PER_WORD + 1).cast("bigint")
        ),
        key_col,
    )
    return (
        hashed_df.groupBy("words", "word")
        .agg(F.bit_or("mask").alias("bits"))
        .sortWithinPartitions("word")
    )


def probe_filter(df: DataFrame, key_col: str, bloom_df: DataFrame) -> DataFrame:
    """Test each key for membership and add the result as `maybe_known`. `df` should have one row per key."""
    num_words = F.coalesce(bloom_df.select("words").limit(1).scalar(), F.lit(1))
    return (
        _add_word_and_mask(df.withColumn("words", num_words), key_col)
        .join(bloom_df.select("word", "bits"), "word", "left")
        .selectExpr(*df.columns, "(bits & mask) <=> mask AS maybe_known")
    )


def _add_word_and_mask(df: DataFrame, key_col: str) -> DataFrame:
    """Add each key's `word` index and bit `mask`. Only the low six bits of each shift distance are used."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(bit_hash, {6 * index}) & 63))"
        for index in range(BITS_SET_PER_KEY)
    )
    return (
        df.withColumn("key_hash", F.xxhash64(key_col))
        .withColumn("bit_hash", F.xxhash64("key_hash"))
        .withColumns(
            {"word": F.pmod("key_hash", "words"), "mask": F.expr(" | ".join(bit_exprs))}
        )
    )
