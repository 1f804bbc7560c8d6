"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one of so many rows; so there are fewer hot keys than this.
HOT_SHARE = 1000
#: Keys that may be sent to every executor.
BROADCAST_KEYS = 500_000
#: Bits per key in a filter of hashes, and its largest size: 32 MB, good for 16 million keys and of some use for 100 million.
FILTER_BITS, MOST_BITS = 16, 1 << 28
#: Bits in one row of such a filter.
_ROW_BITS = 1 << 15


def join_counted(rows: DataFrame, found: DataFrame, key: str, count: str) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row per key and says how many rows it has.

    The few hot keys are broadcast, so that their rows stay where they are; the others are shuffled.
    """
    total = found.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_SHARE > total
    few = F.broadcast(found.where(hot).drop(count))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(found.where(~hot).drop(count), key, "left"))


def with_key_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key isn't in ``wanted``, to be joined with it afterwards.

    Up to BROADCAST_KEYS keys are broadcast, which keeps the other rows out of a shuffle; with more
    keys, all rows are left to the join.
    """
    if wanted.count() > BROADCAST_KEYS:
        return rows
    return rows.join(F.broadcast(wanted.select(key).distinct()), key, "left_semi")


def with_hash_near(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose hash isn't in ``wanted``, to be joined with it afterwards.

    ``key`` is a column of 64-bit hashes in both. One bit stands for each hash, so the filter that is broadcast
    stays small. It grows with ``wanted`` up to MOST_BITS; beyond that, it lets more rows through.
    """
    n_bits = min(MOST_BITS, max(_ROW_BITS, 1 << (FILTER_BITS * wanted.count()).bit_length()))
    bit = F.pmod(F.col(key), F.lit(n_bits))
    at = F.pmod(bit, F.lit(_ROW_BITS))
    filters = (wanted.select(F.floor(bit / _ROW_BITS).alias("_row"), at.alias("_at")).groupBy("_row")
               .agg(F.bitmap_construct_agg("_at").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(filters), (F.floor(bit / _ROW_BITS) == F.col("_row"))
                     & (F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")
