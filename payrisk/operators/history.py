"""Prior-fraud history: what each key had seen before the payment.

"Earlier" is a total order: event time, then ``payment_id`` for payments in
the same second.  All counts run on :func:`payrisk.operators.prefix.prior_totals`,
so a hot merchant or shared card is split into hourly buckets rather than
sent to one task.  These features only look back: adding later payments never
changes an earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.rowwise import EPS, flag
from payrisk.operators.prefix import HOUR_SECONDS, busy_keys, event_micros, null_safe_key, prior_totals, running_totals, time_bucket
from payrisk.sources.sinks import written
from payrisk.sources.tables import LABEL

# Output column per history key (all profiles use the first three).
PRIOR_FRAUD_KEYS = {
    "merchant_historic_fraud_count": "merchant_id",
    "email_has_prior_fraud_count": "buyer_email",
    "card_has_prior_fraud_count": "card_identifier",
    "bin_historic_fraud_count": "bin_first_4",
    "city_historic_fraud_count": "buyer_city",
}


def prior_label_count(df: DataFrame, key: str, out: str, label: str = LABEL,
                      bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Frauds on earlier payments of the key; 0 on the key's first payment."""
    return prior_totals(df, key, {out: F.col(label).cast("long")}, bucket_seconds=bucket_seconds)


def prior_fraud_counts(df: DataFrame, keys: dict[str, str] | None = None, label: str = LABEL,
                       bucket_seconds: int = HOUR_SECONDS, id_col: str = "payment_id") -> DataFrame:
    """(id, one prior-fraud count per output name) for each row of ``df``.

    Each key is computed on its own narrow projection and the results are
    joined on the id, so the plan grows linearly with the number of keys.
    """
    parts = []
    for out, key in (keys or PRIOR_FRAUD_KEYS).items():
        narrow = df.select(id_col, "payment_time", label, key)
        parts.append(prior_label_count(narrow, key, out, label, bucket_seconds).select(id_col, out))
    return join_on_id(parts, id_col)


def join_on_id(parts: list[DataFrame], id_col: str = "payment_id") -> DataFrame:
    """Inner-join narrow per-row results that share one row id."""
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, id_col)
    return out


def ever_fraud_flags(df: DataFrame) -> DataFrame:
    """``email_ever_fraud`` / ``card_ever_fraud``: a prior fraud count above 0."""
    cols = {}
    if "email_has_prior_fraud_count" in df.columns:
        cols["email_ever_fraud"] = flag(F.col("email_has_prior_fraud_count") > 0)
    if "card_has_prior_fraud_count" in df.columns:
        cols["card_ever_fraud"] = flag(F.col("card_has_prior_fraud_count") > 0)
    return df.withColumns(cols)


def merchant_fraud_rate(df: DataFrame, key: str = "merchant_id", label: str = LABEL,
                        bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """prior frauds / (prior payments + 1) per merchant; the first payment has rate 0."""
    out = prior_totals(df, key, {"prior_txn_count": F.lit(1).cast("long"),
                                 "prior_fraud_count": F.col(label).cast("long")},
                       bucket_seconds=bucket_seconds)
    return out.withColumn("merchant_fraud_rate",
                          F.col("prior_fraud_count") / (F.col("prior_txn_count") + F.lit(1)).cast("double"))


def first_occurrence_flag(df: DataFrame, key: str, other: str, out: str, time_col: str = "payment_time",
                          id_col: str = "payment_id") -> DataFrame:
    """1 on the earliest payment of each (key, other) pair, else 0.

    The earliest payment per pair comes from a map-side combined ``min`` over
    (time, id), not a window, so a hot pair is never gathered in one task.
    """
    tmp, names = null_safe_key(df, [key, other], "_fo")
    firsts = (tmp.groupBy(*names)
              .agg(F.min(F.struct(event_micros(time_col).alias("t"), F.col(id_col).alias("i"))).alias("_m"))
              .select(F.col("_m.i").alias(id_col), F.lit(1).cast("long").alias(out)))
    return (df.join(firsts, on=id_col, how="left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("long"))))


def point_in_time_stats(df: DataFrame, key: str = "buyer_email", prefix: str = "email_prior",
                        bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Leak-free key statistics over earlier payments only.

    ``<prefix>_txn_count``, ``<prefix>_avg_price`` (null before the first
    payment), ``<prefix>_unique_merchants`` and ``<prefix>_unique_cards`` (a
    null card key counts as one value).  Distinct counts are running sums of a
    first-occurrence flag per (key, value) pair.
    """
    base = df.select("payment_id", "payment_time", "price", key, "merchant_id", "card_identifier")
    firsts = join_on_id([
        first_occurrence_flag(base, key, "merchant_id", "_first_merchant").select("payment_id", "_first_merchant"),
        first_occurrence_flag(base, key, "card_identifier", "_first_card").select("payment_id", "_first_card"),
    ])
    tmp = base.join(firsts, "payment_id")
    out = prior_totals(tmp, key, {
        "_n": F.lit(1).cast("long"),
        "_amount": F.col("price").cast("decimal(38,6)"),
        f"{prefix}_unique_merchants": F.col("_first_merchant"),
        f"{prefix}_unique_cards": F.col("_first_card"),
    }, bucket_seconds=bucket_seconds, busy=busy_keys(base, [key]))
    return (out.withColumn(f"{prefix}_txn_count", F.col("_n"))
            .withColumn(f"{prefix}_avg_price",
                        F.when(F.col("_n") > 0, F.col("_amount").cast("double") / F.col("_n")))
            .drop("_n", "_amount", "_first_merchant", "_first_card"))


def _so_far(df: DataFrame, key: str) -> DataFrame:
    """Payments, their amount and distinct merchants of the key, up to and including each payment."""
    firsts = first_occurrence_flag(df.select("payment_id", "payment_time", "price", key, "merchant_id"), key, "merchant_id", "_first")
    own = firsts.withColumn("_price", F.coalesce("price", F.lit(0)).cast("decimal(38,6)"))
    earlier = prior_totals(own, key, {"_n": F.lit(1).cast("long"), "_amount": F.col("_price"), "_merchants": F.col("_first")}, busy=busy_keys(df, [key]))
    return earlier.select("payment_id", "price", (F.col("_n") + 1).alias("_n"), (F.col("_amount") + F.col("_price")).cast("double").alias("_amount"),
                          (F.col("_merchants") + F.col("_first")).alias("_merchants"))


def email_so_far(df: DataFrame, key: str = "buyer_email") -> DataFrame:
    """The email statistics of the v2 profile over payments up to and including the row."""
    mean = F.col("_amount") / F.col("_n")
    return _so_far(df, key).select(
        "payment_id", F.col("_n").alias("email_total_txn_count"), mean.alias("email_avg_price"), F.col("_merchants").alias("email_unique_merchants"),
        flag(F.col("_n") == 1).alias("is_new_email"), F.try_divide(F.abs(F.col("price") - mean), mean + F.lit(EPS)).alias("price_deviation_from_avg"))


def card_so_far(df: DataFrame, key: str = "card_identifier") -> DataFrame:
    """The card statistics of the v2 profile over payments up to and including the row."""
    return _so_far(df, key).select("payment_id", F.col("_n").alias("card_total_txn_count"), F.col("_merchants").alias("card_unique_merchants"),
                                   flag(F.col("_n") == 1).alias("is_new_card"))


# Reported frauds are sent to every task when there are no more than this.
SENT_ROWS = 500_000
KNOWN_FRAUD_KEYS = {
    "merchant_known_fraud_count": "merchant_id",
    "email_known_fraud_count": "buyer_email",
    "card_known_fraud_count": "card_identifier",
    "bin_known_fraud_count": "bin_first_4",
    "city_known_fraud_count": "buyer_city",
}


def known_fraud_counts(df: DataFrame, reports: DataFrame, keys: dict[str, str] | None = None, label: str = LABEL) -> DataFrame:
    """``payment_id`` and, per key, the earlier frauds that had been reported by the payment's time.

    Two clocks meet in one running total.  A fraud reported by its own time counts from its payment on; any
    other is an event of its own at the time of its first report (``payment_id``, ``reported_at`` in
    ``reports``), ahead of payments in the same instant.  Only keys with a reported fraud are totalled; all others have 0.
    Reported frauds are few beside payments, so they are written once and, as long as they are few, sent to the payments.
    """
    keys = keys or KNOWN_FRAUD_KEYS
    first = reports.groupBy("payment_id").agg(F.min("reported_at").alias("_known_at"))
    columns = dict.fromkeys(["payment_id", "payment_time", *keys.values()])
    frauds = written(df.where(F.col(label) == 1).select(*columns).join(first, "payment_id"), "reported-frauds")
    near = F.broadcast if frauds.count() <= SENT_ROWS else lambda few: few
    at_once = F.col("_known_at") <= F.col("payment_time")
    counted = near(frauds.where(at_once).select("payment_id", F.lit(1).cast("long").alias("_one")))
    out = df.select("payment_id")
    for name, key in keys.items():
        known = near(frauds.select(F.col(key).alias("_k")).distinct())
        rows = df.select("payment_id", "payment_time", key).join(known, F.col(key).eqNullSafe(F.col("_k")), "left_semi").join(counted, "payment_id", "left")
        payments = rows.select("payment_id", key, event_micros("payment_time").alias("_us"), F.lit(1).alias("_rank"), F.coalesce("_one", F.lit(0)).cast("long").alias("_one"))
        late = frauds.where(~at_once).select("payment_id", key, event_micros("_known_at").alias("_us"), F.lit(0).alias("_rank"), F.lit(1).cast("long").alias("_one"))
        totals = running_totals(payments.unionByName(late), [key], {name: F.col("_one")}, time_bucket(F.col("_us")), [F.col("_us"), F.col("_rank"), F.col("payment_id")],
                                busy=busy_keys(df, [key]))
        out = out.join(totals.where("_rank = 1").select("payment_id", name), "payment_id", "left")
    return out.fillna(0, list(keys))


def known_fraud_rate(df: DataFrame, known: DataFrame, key: str = "merchant_id") -> DataFrame:
    """The rate of :func:`merchant_fraud_rate` over the frauds in ``known``: ``payment_id`` and one count of the merchant's known frauds."""
    count = next(c for c in known.columns if c != "payment_id")
    earlier = prior_totals(df.select("payment_id", "payment_time", key), key, {"prior_txn_count": F.lit(1).cast("long")})
    return earlier.join(known, "payment_id").select("payment_id", (F.col(count) / (F.col("prior_txn_count") + 1)).alias("merchant_fraud_rate"))


def point_in_time_card_stats(df: DataFrame) -> DataFrame:
    """Earlier payments and distinct merchants of the card, and earlier payments of its BIN prefix."""
    first = first_occurrence_flag(df.select("payment_id", "payment_time", "card_identifier", "merchant_id"), "card_identifier", "merchant_id", "_first")
    card = prior_totals(first, "card_identifier", {"card_prior_txn_count": F.lit(1).cast("long"), "card_prior_unique_merchants": F.col("_first")},
                        busy=busy_keys(df, ["card_identifier"]))
    prefix = prior_totals(df.select("payment_id", "payment_time", "bin_first_4"), "bin_first_4", {"bin_prior_txn_count": F.lit(1).cast("long")})
    return card.join(prefix.select("payment_id", "bin_prior_txn_count"), "payment_id").select(
        "payment_id", "card_prior_txn_count", "card_prior_unique_merchants", flag(F.col("card_prior_txn_count") == 0).alias("is_first_card_payment"), "bin_prior_txn_count")
