"""Which key does a column refer to?  Found by grouping the values of all tables at once.

Tables are never compared in pairs.  Every value is sent once with its column,
and one grouping by value tells which columns share it.  Values shared by the
same columns are then counted together, so the step that pairs columns works on
a handful of column sets, however common a value is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Longer texts are grouped by their digest.
SHORT_BYTES = 32


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``source`` (table and column), ``value`` and ``repeated`` for each distinct value of each column.

    Whole numbers and texts take part; a number never equals a text.  A value is
    repeated when rows hold it that differ in any column.
    """
    parts = []
    for name, df in tables.items():
        cells = []
        for field in df.schema.fields:
            column = F.col(f"`{field.name}`")
            if isinstance(field.dataType, _WHOLE):
                value = F.concat(F.lit("n"), column.cast("string"))
            elif isinstance(field.dataType, T.StringType):
                value = F.concat(F.lit("s"), F.when(F.octet_length(column) > SHORT_BYTES, F.sha2(column, 256)).otherwise(column))
            else:
                continue
            cells.append(F.struct(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name")).alias("source"),
                                  value.alias("value")))
        # Nulls are skipped by the hash, so their places are hashed too.
        every = [F.col(f"`{c}`") for c in df.columns]
        row = F.xxhash64(*every, *[c.isNull() for c in every])
        if cells:
            parts.append(df.select(row.alias("row"), F.explode(F.array(*cells)).alias("cell")).select("row", "cell.*"))
    return reduce(DataFrame.unionByName, parts).where("value is not null").groupBy("source", "value").agg(
        (F.min("row") != F.max("row")).alias("repeated"))


def find_join_keys(values: DataFrame) -> DataFrame:
    """For each column that isn't a key, the key of another table that holds most of its values.

    ``values`` comes from ``column_values``.  A key is a column whose values all
    stand in one row.  Ties go to the key with the fewest values, then by name.
    """
    columns = values.groupBy("source").agg(F.count(F.lit(1)).alias("size"), (~F.bool_or("repeated")).alias("is_key"))
    sets = values.groupBy("value").agg(F.collect_set("source").alias("sources")).where(F.size("sources") > 1).groupBy(
        F.sort_array("sources").alias("sources")).agg(F.count(F.lit(1)).alias("shared"))
    pairs = sets.select("shared", "sources", F.explode("sources").alias("source")).select(
        "shared", "source", F.explode("sources").alias("key")).where("source.table_name <> key.table_name")
    matched = pairs.groupBy("source", "key").agg(F.sum("shared").alias("matched_values"))
    keys = columns.where("is_key").select(F.col("source").alias("key"), F.col("size").alias("key_values"))
    others = columns.where("not is_key").select("source", F.col("size").alias("distinct_values"))
    best = Window.partitionBy("source").orderBy(F.desc("matched_values"), "key_values", "key")
    return (matched.join(keys, "key").join(others, "source").withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("source.table_name", "source.column_name", F.col("key.table_name").alias("key_table"),
                    F.col("key.column_name").alias("key_column"), "distinct_values", "matched_values", "key_values"))
