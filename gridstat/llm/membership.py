"""A fixed-size filter for "may this key be among those?".

Joining a few documents' keys to a text table moves every text over the
network first.  Filtering by this bit table beforehand leaves nearly only the
texts that will match.  The table has the same size for any number of keys;
the more keys, the more rows pass needlessly, and the join that follows still
decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25          # 4 MB


def bit_table(keys: DataFrame, bit: Column) -> np.ndarray:
    """Table with every non-null ``bit`` (0 to BITS - 1) of ``keys`` set, built by Spark.

    Spark numbers bits and their 4096-byte buckets from 1.
    """
    parts = keys.select((bit + 1).alias("bit")).dropna().groupBy(
        F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    table = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in zip(parts.column("bucket").to_pylist(), parts.column("bits")):
        own = np.frombuffer(bits.as_buffer(), np.uint8)
        table[(bucket - 1) * 4096: (bucket - 1) * 4096 + len(own)] = own
    return table


def key_bit(key: Column) -> Column:
    """The bit of an integer key; null for a null key."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key.cast("long")), F.lit(BITS)))


def has_bits(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of ``bits`` is set."""
    return ((table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).astype(bool)


def member_filter(keys: DataFrame, column: str, value: Column) -> Column:
    """True where ``value`` may be in ``keys[column]``; never false where it is."""
    shared = keys.sparkSession.sparkContext.broadcast(bit_table(keys, key_bit(F.col(column))))

    @F.arrow_udf("boolean")
    def maybe(bits: pa.Array) -> pa.Array:
        known = bits.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(known & has_bits(shared.value, bits.fill_null(0).to_numpy()))

    return maybe(key_bit(value))
