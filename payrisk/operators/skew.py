"""Joins with per-key tables that stay spread out when one key holds a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.sinks import written

# A key with more rows than this is joined by several tasks.
ROWS_A_PART = 1_000_000


def number_of_parts(size: str, rows_a_part: int = ROWS_A_PART) -> Column:
    """Parts over which a key with ``size`` rows is dealt; 1 for most."""
    return F.greatest(F.ceil(F.col(size) / rows_a_part), F.lit(1)).cast("long")


def deal(rows: DataFrame, sizes: DataFrame, keys: list[str], spread_by: str, size: str, rows_a_part: int = ROWS_A_PART) -> DataFrame:
    """``rows`` with ``_part``, a hash of ``spread_by`` within the parts of the row's key.

    The busy keys of ``sizes`` are broadcast: there are fewer than one in ``rows_a_part`` rows.  Rows with a null key are spread too.
    """
    busy = F.broadcast(sizes.where(F.col(size) > rows_a_part).select(*keys, number_of_parts(size, rows_a_part).alias("_parts")))
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    place = F.xxhash64(spread_by)
    part = F.when(no_key, place).otherwise(F.coalesce(F.pmod(place, F.col("_parts")), F.lit(0).cast("long")))
    return rows.join(busy, keys, "left").withColumn("_part", part).drop("_parts")


def copy_to_parts(table: DataFrame, parts: Column) -> DataFrame:
    """Each key's row of ``table`` once for each of its parts."""
    return table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))


def join_per_key(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str, how: str = "inner", size: str | None = None,
                 rows_a_part: int = ROWS_A_PART) -> DataFrame:
    """``rows`` with the columns that ``table`` holds once per key, joined on the key and a part of its rows.

    ``size`` names the column of ``table`` with the key's number of rows; without it they are counted.
    """
    if size:
        sizes, sized = table.select(*keys, size), table
    else:
        size = "_size"
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(size))
        sized = table.join(sizes, keys)
    copies = copy_to_parts(sized, number_of_parts(size, rows_a_part)).drop("_size")
    return deal(rows, sizes, keys, spread_by, size, rows_a_part).join(copies, [*keys, "_part"], how).drop("_part")


def number_keys(df: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """``df`` with each text key replaced by a number of its own; null stays null.

    For rows that are dealt out by their keys many times: a number moves with a fraction of a text's bytes.
    """
    for key in keys:
        values = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        numbers = written(values.withColumn("_number", F.monotonically_increasing_id()), "key-numbers")
        df = join_per_key(df, numbers, [key], spread_by, "left", size="_rows").withColumn(key, F.col("_number")).drop("_number", "_rows")
    return df
