"""Declared schemas and readers for the payment feed, scores and dictionaries.

Cleaning rules shared by every job:

* A repeated delivery is an identical copy of a row with the same
  ``payment_id`` (or ``payment_id`` and ``model_version`` for scores), so
  dropping duplicates on that key equals a full-row ``distinct`` while hashing
  one column instead of all of them.
* ``payment_date`` must parse as ``yyyy-MM-dd HH:mm:ss`` (read as UTC); null and
  impossible dates such as ``0000-00-00 00:00:00`` leave the analysis set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.session import ensure_utc

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LABEL = "is_fraud_transaction"
PAYMENT_TIME = "payment_time"
# Out-of-time cutoff of the training split (UTC).
CUTOFF = "2024-09-01 00:00:00"

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("is_fraud_transaction", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("installment", T.LongType()),
    T.StructField("is_threeds", T.LongType()),
    T.StructField("payment_source_id", T.LongType()),
    T.StructField("payment_channel", T.StringType()),
    T.StructField("payment_group", T.StringType()),
    T.StructField("payment_currency", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("bin_number", T.LongType()),
    T.StructField("last_four_digits", T.LongType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_family", T.StringType()),
    T.StructField("card_association", T.StringType()),
    T.StructField("buyer_email", T.StringType()),
    T.StructField("buyer_name", T.StringType()),
    T.StructField("buyer_surname", T.StringType()),
    T.StructField("buyer_gsm", T.StringType()),
    T.StructField("buyer_city", T.StringType()),
    T.StructField("buyer_country", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_register_date", T.StringType()),
    T.StructField("merchant_work_beginning_date", T.StringType()),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("merchant_company_type", T.StringType()),
    T.StructField("merchant_source_name", T.StringType()),
    T.StructField("merchant_segment", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_onboarding_source", T.StringType()),
    T.StructField("blockage_day_count", T.LongType()),
    T.StructField("settlement_period", T.LongType()),
])

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("payment_date", T.TimestampType()),
    T.StructField("is_fraud_transaction", T.LongType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("final_prediction", T.LongType()),
])

CATEGORY_CODES_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("code", T.LongType()),
])

FRAUD_REPORTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

# Stands for a quoted empty field while a CSV file is read; an empty field without quotes is null.
EMPTY_TEXT = "\x00"


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parse_time(col: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """String to timestamp; null when the text is not a real time in ``fmt``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as delivered, with the declared schema (no inference)."""
    ensure_utc(spark)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(table_path(data_dir, "payments"))


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed UTF-8 CSV exports of the feed, with columns found by name; files of one export share their order.

    ``misfit`` is the text of a row with a field that does not fit its declared type, else
    null.  An empty field is null and ``""`` is empty text; quoted text may hold line breaks, so a file is read by one task.
    """
    ensure_utc(spark)
    form = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": EMPTY_TEXT}
    declared = {f.name: f for f in PAYMENTS_SCHEMA.fields}
    found = [declared.get(name, T.StructField(name, T.StringType())) for name in spark.read.csv(path, **form).columns]
    rows = spark.read.schema(T.StructType([*found, T.StructField("misfit", T.StringType())])).csv(
        path, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="misfit", **form)
    texts = {f.name for f in PAYMENTS_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in PAYMENT_COLUMNS], "misfit")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(MODEL_SCORES_SCHEMA).parquet(table_path(data_dir, "model_scores"))


def read_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(CATEGORY_CODES_SCHEMA).parquet(table_path(data_dir, "category_codes"))


def read_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(FRAUD_REPORTS_SCHEMA).parquet(table_path(data_dir, "fraud_reports"))


def distinct_payments(raw: DataFrame) -> DataFrame:
    """Repeated deliveries once (copies share their ``payment_id``)."""
    return raw.dropDuplicates(["payment_id"])


def with_payment_time(df: DataFrame, name: str = PAYMENT_TIME) -> DataFrame:
    return df.withColumn(name, parse_time("payment_date"))


def clean_payments(raw: DataFrame, keep_string_date: bool = False) -> DataFrame:
    """Distinct payments with a valid time.

    Adds ``payment_time`` (timestamp, UTC).  ``payment_date`` stays the raw
    text when ``keep_string_date`` is set; otherwise it is replaced by the
    parsed timestamp as well, which is what the feature tables carry.
    """
    df = with_payment_time(distinct_payments(raw)).filter(F.col(PAYMENT_TIME).isNotNull())
    if not keep_string_date:
        df = df.withColumn("payment_date", F.col(PAYMENT_TIME))
    return df


def load_payments(spark: SparkSession, data_dir: str, keep_string_date: bool = False) -> DataFrame:
    """The analysis set: distinct payments with a valid time."""
    return clean_payments(read_payments(spark, data_dir), keep_string_date)


def scored_rows(scores: DataFrame, require_decision: bool = True) -> DataFrame:
    """Distinct score rows with a score (and, by default, a decision)."""
    df = scores.dropDuplicates(["payment_id", "model_version"]).filter(F.col("fraud_probability").isNotNull())
    if require_decision:
        df = df.filter(F.col("final_prediction").isNotNull())
    return df


def load_scores(spark: SparkSession, data_dir: str, require_decision: bool = True) -> DataFrame:
    return scored_rows(read_model_scores(spark, data_dir), require_decision)


def payment_days(raw: DataFrame, since: str | None = None) -> list:
    """The UTC days that have payments with a valid time, ascending (``since``: a first time, inclusive).

    Reads only ``payment_date``; repeated deliveries cannot change the set of
    days, so no deduplication shuffle is needed, and the distinct is combined
    map-side down to one row per day.
    """
    if since is not None:
        raw = raw.filter(F.col("payment_date") >= F.lit(since))
    days = (raw.select(F.to_date(parse_time("payment_date")).alias("d"))
            .filter(F.col("d").isNotNull()).distinct())
    return sorted(r.d for r in days.collect())


def cutoff_time() -> Column:
    """The out-of-time cutoff as a timestamp literal."""
    return F.to_timestamp(F.lit(CUTOFF))


def split_label(time_col: str = PAYMENT_TIME) -> Column:
    """'train' before the cutoff, 'test' from it on."""
    return F.when(F.col(time_col) < cutoff_time(), F.lit("train")).otherwise(F.lit("test"))
