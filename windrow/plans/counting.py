"""Bitmap encoding of dense integer sets, such as offsets, to reduce shuffle volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import shift_left, shift_right
from windrow.schemas import PARTITION_KEY

WORD_BITS = 64


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit bitmap word that contains ``value``."""
    return F.shiftright(value, 6)


def bit_index(value: Column) -> Column:
    """Return the bit position of ``value`` within its word."""
    return value.bitwiseAND(WORD_BITS - 1).cast("int")


def bits_from(bits: Column, value: Column) -> Column:
    """Mask a word to the bits at or above the position of ``value``."""
    return bits.bitwiseAND(shift_left(F.lit(-1), bit_index(value)))


def bits_below(bits: Column, value: Column) -> Column:
    """Mask a word to the bits below the position of ``value``."""
    return bits.bitwiseXOR(bits_from(bits, value))


def lowest_set_bit(bits: Column) -> Column:
    """Return the index of a word's lowest set bit, or null if no bit is set."""
    is_sign_bit_only = bits == -(1 << (WORD_BITS - 1))
    return F.when(is_sign_bit_only, WORD_BITS - 1).when(
        bits != 0, F.bit_count(F.bitwise_not(bits).bitwiseAND(bits - 1))
    )


def pack_bits(value: Column) -> Column:
    """Aggregate values into a word with the bit for each value set."""
    return F.bit_or(shift_left(F.lit(1), bit_index(value)))


def build_bitmap(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Pack each key's values into rows of ``word`` and ``bits``, with any extra aggregates computed per word.

    Duplicates set the same bit, and packing happens map-side, so this shuffles up to 64 times fewer rows
    than ``distinct``. The words of a hot key are distributed across all tasks.
    """
    value = F.col(value_col)
    return df.groupBy(*keys, word_index(value).alias("word")).agg(
        pack_bits(value).alias("bits"), *aggregates
    )


def count_set_bits(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression that counts the set bits across all words."""
    return F.zeroifnull(F.sum(F.bit_count(bits)))


def explode_bitmap(
    bitmap: DataFrame, output_col: str, bits: Column | str = "bits"
) -> DataFrame:
    """Explode each word into one row per set bit in ``bits``, with the decoded value in ``output_col``."""
    return (
        bitmap.withColumn(
            output_col, F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
        )
        .filter(F.getbit(bits, output_col) == 1)
        .withColumn(output_col, F.col("word") * WORD_BITS + F.col(output_col))
    )


def explode_consecutive_runs(
    bitmap: DataFrame, start_col: str, length_col: str
) -> DataFrame:
    """Explode each word into one row per run of consecutive values, described by ``start_col`` and ``length_col``."""
    bits = F.col("bits")
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    next_gap = lowest_set_bit(
        F.bitwise_not(shift_right(bits, bit_index(F.col(start_col))))
    )
    runs = explode_bitmap(bitmap, start_col, run_starts).withColumn(
        length_col, F.coalesce(next_gap, F.lit(WORD_BITS)).cast("long")
    )
    return runs.drop("word", "bits")


def count_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``records`` per key, deduplicated by topic partition and offset."""
    bitmap = build_bitmap(
        records, list(dict.fromkeys([*keys, *PARTITION_KEY])), "msg_offset"
    )
    return bitmap.groupBy(*keys).agg(count_set_bits().alias("records"))
