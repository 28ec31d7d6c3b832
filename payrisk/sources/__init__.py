"""Readers, cleaning rules and sinks for the payment tables."""

from payrisk.sources.tables import (
    CATEGORY_CODES_SCHEMA,
    CUTOFF,
    LABEL,
    MODEL_SCORES_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENT_TIME,
    PAYMENTS_SCHEMA,
    TIME_FORMAT,
    clean_payments,
    cutoff_time,
    distinct_payments,
    load_payments,
    load_scores,
    parse_time,
    payment_days,
    read_category_codes,
    read_model_scores,
    read_payments,
    read_payments_csv,
    scored_rows,
    split_label,
    table_path,
)

__all__ = [
    "CATEGORY_CODES_SCHEMA", "CUTOFF", "LABEL", "MODEL_SCORES_SCHEMA", "PAYMENT_COLUMNS",
    "PAYMENT_TIME", "PAYMENTS_SCHEMA", "TIME_FORMAT", "clean_payments", "cutoff_time",
    "distinct_payments", "load_payments", "load_scores", "parse_time", "payment_days", "read_category_codes",
    "read_model_scores", "read_payments", "read_payments_csv", "scored_rows", "split_label",
    "table_path",
]
