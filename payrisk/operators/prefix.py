"""Running totals per key that stay spread out when one key is hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; the
hot marketplace merchant holds about a tenth of all payments, and one key may
hold far more.  :func:`running_totals` instead partitions by (key, bucket),
where the bucket is a coarse, order-preserving slice of the ordering (an hour
of event time, a range of scores):

1. inside each (key, bucket) a window computes the total over the earlier
   rows of that bucket;
2. a ``groupBy(key, bucket)`` (map-side combined) totals every bucket, and a
   window over those bucket totals -- one row per bucket, so a key's partition
   is bounded by its number of buckets, not its rows -- gives each bucket the
   sum of all earlier buckets;
3. an equi-join on (key, bucket) adds the offset.  The row side is already
   hash-partitioned on exactly those columns by step 1, so only the small
   bucket table moves.

Most emails and cards have a few payments each, so their buckets would be
about as many as their rows.  With the list of :func:`busy_keys`, only those
keys are cut into buckets; steps 2 and 3 then move a small table.

Null keys form one group of their own: every key becomes a (filled value,
is-null flag) pair, which also makes the join an ordinary equi-join.

:func:`trailing_totals` builds rolling-window counts and sums as a difference
of two running totals within a slice of time, so a busy key's one-hour frame is
never re-aggregated row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR_SECONDS = 3600
MICROS = 1_000_000
# Longest spans in one slice of time of a rolling window; the rows of one of them are copied to the next slice.
SPANS_A_SLICE = 4
# Keys with about this many rows are cut into buckets; they are counted on one in COUNTED_ROWS of the rows.
BUSY_ROWS = 100_000
COUNTED_ROWS = 64


def _filled_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    return F.lit(0).cast(dtype)


def null_safe_key(df: DataFrame, keys: list[str], prefix: str = "_key") -> tuple[DataFrame, list[str]]:
    """Add a non-null (value, is_null) column pair per key; returns the new names.

    Grouping or joining on the pairs treats a null key as one group of its own,
    as ``partitionBy`` does, while staying a plain equi-join.
    """
    names: list[str] = []
    cols: dict[str, Column] = {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        v, n = f"{prefix}{i}_v", f"{prefix}{i}_n"
        cols[v] = F.coalesce(F.col(k), _filled_default(dtype))
        cols[n] = F.col(k).isNull()
        names += [v, n]
    return df.withColumns(cols), names


def busy_keys(df: DataFrame, keys: list[str], id_col: str = "payment_id", rows: int = BUSY_ROWS) -> DataFrame:
    """The keys with about ``rows`` rows or more, counted on a part of the rows chosen by a hash of their id.

    The list only decides how work is dealt out; totals are the same whatever it holds.
    """
    counted, part = null_safe_key(df.where(F.pmod(F.xxhash64(id_col), F.lit(COUNTED_ROWS)) == 0).select(*keys), keys, "_rk")
    return counted.groupBy(*part).count().where(F.col("count") * COUNTED_ROWS >= rows).select(*part, F.lit(True).alias("_busy"))


def running_totals(df: DataFrame, keys: list[str], values: dict[str, Column], bucket: Column,
                   order: list[Column], mode: str = "before", busy: DataFrame | None = None) -> DataFrame:
    """Add, per row, totals of ``values`` over the row's key up to the row.

    ``mode="before"``: rows strictly earlier in ``order``, which must be a total
    order within a key (for example event time, then payment id).
    ``mode="through"``: rows whose single numeric ``order`` value is at most the
    row's, ties included (a range frame).

    ``bucket`` must never decrease along ``order``.  Output columns carry the
    names of ``values``; an empty total is 0.  With ``busy`` (of :func:`busy_keys`)
    all rows of any other key are totalled in one task.
    """
    if mode not in ("before", "through"):
        raise ValueError("mode must be 'before' or 'through'")
    tmp, part = null_safe_key(df, keys, "_rk")
    if busy is None:
        tmp = tmp.withColumn("_rb", bucket.cast("long"))
    else:
        tmp = tmp.join(F.broadcast(busy), part, "left").withColumn("_rb", F.when(F.col("_busy"), bucket.cast("long"))).drop("_busy")
    vin = {f"_rv_{name}": expr for name, expr in values.items()}
    tmp = tmp.withColumns(vin)
    grp = [*part, "_rb"]

    w = Window.partitionBy(*grp).orderBy(*order)
    w = (w.rowsBetween(Window.unboundedPreceding, -1) if mode == "before"
         else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = tmp.withColumns({
        f"_rw_{name}": F.coalesce(F.sum(f"_rv_{name}").over(w), F.lit(0).cast(tmp.schema[f"_rv_{name}"].dataType))
        for name in values
    })

    totals = (tmp if busy is None else tmp.where("_rb IS NOT NULL")).groupBy(*grp).agg(*[F.sum(f"_rv_{name}").alias(f"_rt_{name}") for name in values])
    wb = Window.partitionBy(*part).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*grp, *[
        F.coalesce(F.sum(f"_rt_{name}").over(wb), F.lit(0).cast(totals.schema[f"_rt_{name}"].dataType))
        .alias(f"_ro_{name}") for name in values
    ])
    if busy is None:
        joined = within.join(offsets, on=grp, how="inner")
    else:
        joined = within.join(offsets, on=grp, how="left").fillna(0, [f"_ro_{name}" for name in values])
    out = joined.withColumns({name: F.col(f"_rw_{name}") + F.col(f"_ro_{name}") for name in values})
    drop = [*grp, *vin, *[f"_rw_{n}" for n in values], *[f"_ro_{n}" for n in values]]
    return out.drop(*drop)


def time_bucket(micros: Column, bucket_seconds: int = HOUR_SECONDS) -> Column:
    """Order-preserving slice of event time in microseconds."""
    return F.floor(micros / F.lit(bucket_seconds * MICROS))


def event_micros(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def prior_totals(df: DataFrame, key: str, values: dict[str, Column], time_col: str = "payment_time",
                 id_col: str = "payment_id", bucket_seconds: int = HOUR_SECONDS, busy: DataFrame | None = None) -> DataFrame:
    """Totals over earlier rows of the key, earlier meaning before in (time, id) order."""
    us = event_micros(time_col)
    return running_totals(df, [key], values, time_bucket(us, bucket_seconds), [us, F.col(id_col)], mode="before",
                          busy=busy_keys(df, [key], id_col) if busy is None else busy)


def trailing_totals(df: DataFrame, key: str, spans: dict[str, int], sums: dict[str, Column] | None = None,
                    time_col: str = "payment_time", id_col: str = "payment_id",
                    bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Rolling counts (and sums) over the other rows of the key in (t - span, t].

    For each span name ``s`` returns ``<s>_count`` and, for each sum name ``v``,
    ``<s>_<v>``, one row per ``id_col``.  Rows at the same time count; a row
    exactly one span older does not.

    Method: rows are dealt out once by (key, slice of time).  A slice lasts
    several of the longest spans, and rows in its last span are also copied to
    the next slice, so each slice holds every frame of its own rows.  With C(t)
    the slice's running total through time t (ties included), the frame total
    is C(t) - C(t - span) minus the row itself.  C at t - span is read by
    adding one zero-valued probe row per span at that time, in the same task.
    """
    sums = sums or {}
    longest = max(spans.values())
    length = max(bucket_seconds, SPANS_A_SLICE * longest)
    us = F.col("_us")
    own = time_bucket(us, length)
    base = df.select(F.col(id_col).alias("_id"), F.col(key).alias("_key"), event_micros(time_col).alias("_us"),
                     *[expr.alias(f"_val_{name}") for name, expr in sums.items()])
    reaches_next = time_bucket(us + F.lit(longest * MICROS), length) > own
    slices = F.when(reaches_next, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = base.select("*", F.explode(slices).alias("_slice")).repartition("_key", "_slice")

    probes = [F.struct(us.alias("_t"), F.lit(0).alias("_probe"))]
    probes += [F.struct((us - F.lit(seconds * MICROS)).alias("_t"), F.lit(j).alias("_probe")) for j, seconds in enumerate(spans.values(), start=1)]
    events = dealt.withColumn("_own", F.col("_slice") == own).select(
        "*", F.inline(F.when(F.col("_own"), F.array(*probes)).otherwise(F.array(probes[0]))))
    is_event = F.col("_probe") == 0
    through = Window.partitionBy("_key", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cum = events.withColumns({"_cum_count": F.count_if(is_event).over(through),
                              **{f"_cum_{n}": F.coalesce(F.sum(F.when(is_event, F.col(f"_val_{n}"))).over(through), F.lit(0)) for n in sums}})

    def at(j: int, name: str) -> Column:
        return F.max(F.when(F.col("_probe") == j, F.col(name)))

    aggs = [at(0, "_cum_count").alias("_c0")]
    aggs += [at(0, f"_cum_{n}").alias(f"_s0_{n}") for n in sums]
    aggs += [at(0, f"_val_{n}").alias(f"_own_{n}") for n in sums]
    for j, span in enumerate(spans, start=1):
        aggs.append(at(j, "_cum_count").alias(f"_c_{span}"))
        aggs += [at(j, f"_cum_{n}").alias(f"_s_{span}_{n}") for n in sums]
    per_id = cum.where("_own").groupBy("_key", "_slice", "_id").agg(*aggs)
    outs = [F.col("_id").alias(id_col)]
    for span in spans:
        outs.append((F.col("_c0") - F.col(f"_c_{span}") - 1).alias(f"{span}_count"))
        outs += [(F.col(f"_s0_{n}") - F.col(f"_s_{span}_{n}") - F.col(f"_own_{n}")).alias(f"{span}_{n}")
                 for n in sums]
    return per_id.select(*outs)
