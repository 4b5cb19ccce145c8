"""Bit filters of a fixed size, built and probed with SQL functions.

A filter of ``bits`` bits marks the slots of 64-bit hashes.  Its size never
depends on the data, so it can always be broadcast; more data only makes false
hits likelier, and callers treat a hit as "maybe".
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MiB when full.
FILTER_BITS = 1 << 27
#: Bits in one row of a filter, as bitmap_construct_agg packs them.
_ROW_BITS = 1 << 15


def slot_of(hashed: Column, bits: int = FILTER_BITS, turn: int = 0) -> Column:
    """The slot of a 64-bit hash; another ``turn`` gives an independent slot."""
    return F.pmod(F.xxhash64(hashed, F.lit(turn)), F.lit(bits))


def mark(slots: DataFrame) -> DataFrame:
    """The filter that holds every value of the column ``slot``."""
    return (slots.groupBy(F.expr(f"slot div {_ROW_BITS}").alias("bitmap_row"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _ROW_BITS).alias("bitmap")))


def maybe_in(df: DataFrame, slot: Column, marked: DataFrame, flag: str) -> DataFrame:
    """``df`` with the boolean ``flag``: whether the filter has the row's slot; no row moves."""
    probed = df.withColumn("_slot", slot).withColumn("_row", F.expr(f"_slot div {_ROW_BITS}"))
    rows = F.broadcast(marked.select(F.col("bitmap_row").alias("_row"), F.col("bitmap").alias("_bitmap")))
    at = (F.col("_slot") % _ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.col("_bitmap").substr((at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return probed.join(rows, "_row", "left").withColumn(flag, hit).drop("_slot", "_row", "_bitmap")


def as_array(marked: DataFrame, bits: int) -> np.ndarray:
    """The filter as packed bytes for Python tasks: bit i of byte j stands for slot 8 * j + i."""
    packed = np.zeros(bits // 8, dtype=np.uint8)
    for row in marked.toLocalIterator():
        at = row["bitmap_row"] * _ROW_BITS // 8
        packed[at: at + len(row["bitmap"])] = np.frombuffer(row["bitmap"], np.uint8)
    return packed


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame, home: str, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the rows whose id is in the only column of ``dropped``; rows without an id stay.

    Rows that the ids' filter rules out pass straight through; only the others
    are shuffled for an exact join.  The filter is written below ``home``.
    """
    dropped = dropped.toDF("_dropped")
    mark(dropped.select(slot_of(F.col("_dropped"), bits).alias("slot"))).write.parquet(f"{home}/dropped-filter")
    marked = docs.sparkSession.read.parquet(f"{home}/dropped-filter")
    probed = maybe_in(docs, slot_of(F.col(id_col).cast("long"), bits), marked, "_maybe")
    checked = probed.where("_maybe").join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
    return probed.where("not _maybe").unionByName(checked).select(docs.columns)
