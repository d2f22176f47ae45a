"""HyperLogLog sketches whose estimate depends only on the set of values, not on order, duplicates or merging.

A sketch is a sorted array of its non-empty registers, each packing its index and maximum rank into one integer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This precision gives a standard error of 0.4%.
REGISTER_BITS = 16
N_REGISTERS = 1 << REGISTER_BITS
MAX_RANK = 40
_RANK_BITS = 6

# Up to this load factor (distinct values per register), linear counting gives the better estimate.
LINEAR_COUNTING_LOAD = 3.5


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count ``n_rows`` and a ``sketch`` of the distinct values for each group."""
    value_hash = F.xxhash64(value_col)
    rank_bits = F.pmod(value_hash, F.lit(1 << (MAX_RANK - 1))) + (1 << (MAX_RANK - 1))
    rank = F.bit_count(rank_bits.bitwiseXOR(rank_bits - 1))
    entry = (
        F.shiftleft(
            F.shiftrightunsigned(value_hash, 64 - REGISTER_BITS).cast("int"), _RANK_BITS
        )
        + rank
    )
    return _collect_registers(
        df.select(*keys, entry.alias("entry"), F.lit(1).alias("n_rows")), keys
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into coarser groups, giving the same result as ``build_sketches`` with these ``keys``."""
    entries_df = sketches_df.select(
        *keys, "n_rows", F.posexplode("sketch").alias("position", "entry")
    )
    return _collect_registers(
        entries_df.withColumn("n_rows", F.expr("if(position = 0, n_rows, 0)")), keys
    )


def estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count. Powers of two are summed as integers to avoid order-dependent rounding."""

    def add_register(acc: Column, entry: Column) -> Column:
        return acc + F.call_function(
            "shiftright", F.lit(1 << MAX_RANK), entry % (1 << _RANK_BITS)
        )

    n_empty = N_REGISTERS - F.size(sketch_col)
    harmonic_sum = F.aggregate(
        sketch_col, n_empty.cast("long") * (1 << MAX_RANK), add_register
    ) / (1 << MAX_RANK)
    raw_estimate = 0.7213 / (1 + 1.079 / N_REGISTERS) * N_REGISTERS**2 / harmonic_sum
    load_factor = F.log(F.try_divide(F.lit(N_REGISTERS), n_empty))
    return F.round(
        F.when(
            load_factor <= LINEAR_COUNTING_LOAD, load_factor * N_REGISTERS
        ).otherwise(raw_estimate)
    ).cast("long")


def _collect_registers(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    entries_by_register = entries_df.groupBy(*keys, F.shiftright("entry", _RANK_BITS))
    registers_df = entries_by_register.agg(
        F.max("entry").alias("entry"), F.sum("n_rows").alias("n_rows")
    )
    return registers_df.groupBy(*keys).agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("sort_array(collect_list(entry)) AS sketch"),
    )
