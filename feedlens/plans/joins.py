"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"

# Maximum number of rows in a Bloom filter. Each row holds up to 64 words of 64 bits, about 10 MB in total.
_FILTER_ROWS = 1 << 14


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size is small, and otherwise splits skewed
    partitions of ``df`` across tasks. However, it only splits joins that have their own shuffles. The lookup is
    usually aggregated by the join key, and the result is often grouped by it again, so a plain join would share
    those shuffles and leave the hot key in one task. Adding the key's hash as an extra join key prevents this.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    joined_df = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [*join_keys, _KEY_HASH], how
    )
    return joined_df.drop(_KEY_HASH)


def _build_bloom_filter(keys_df: DataFrame, key_col: str) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys in ``keys_df`` and the join condition that tests membership.

    A key matches at most one filter row. The filter's size is bounded, and its words are packed into maps because a
    broadcast row takes several times the memory of a word.
    """
    key_hash = F.xxhash64(key_col)
    row_idx = F.pmod(F.shiftright(key_hash, 12), _FILTER_ROWS)
    word_idx = F.pmod(F.shiftright(key_hash, 6), 64).cast("byte")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    words_df = keys_df.groupBy(row_idx.alias("_row"), word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bloom_df = words_df.groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words")
    )
    is_bit_set = bit_mask.bitwiseAND(F.try_element_at("_words", word_idx)) != 0
    return F.broadcast(bloom_df), (row_idx == F.col("_row")) & is_bit_set


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` is in ``keys_df``, without shuffling ``df``. False positives are possible."""
    return df.join(*_build_bloom_filter(keys_df, "id"), "left_semi")


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Flag rows whose ``key_col`` is in ``keys_df``, without shuffling ``df``. False positives are possible."""
    return df.join(*_build_bloom_filter(keys_df, key_col), "left").select(
        *df.columns, F.isnotnull("_row").alias(flag_col)
    )
