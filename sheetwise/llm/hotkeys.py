"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in HOT_SHARE is hot, so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and its row count ``size``.

    Rows of hot keys meet a broadcast table of fewer than HOT_SHARE rows and
    don't move, so no task gets all rows of such a key.  The others are shuffled.
    """
    hot = F.col(size) > rows.count() / HOT_SHARE
    few = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(groups.where(~hot), key))
