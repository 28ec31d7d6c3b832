"""Per-row feature expressions: calendar, price, card and merchant/geography.

Every function returns a list of named Columns for ``df.select`` or a dict for
``df.withColumns``; nothing here shuffles.  Flags are 0/1 ``tinyint`` values
built by casting the predicate, so a flag is null exactly when its input is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.sources.tables import TIME_FORMAT

EPS = 1e-9
# Home market for the foreign-buyer flag.
HOME_COUNTRY = "Turkey"
# First day of the weekend (Monday 1 ... Sunday 7) in the two feature profiles.
WEEKEND_FROM_V2 = 6
WEEKEND_FROM_ADVANCED = 5


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(predicate: Column) -> Column:
    """0/1 tinyint flag that stays null when the predicate is null."""
    return predicate.cast("tinyint")


def day_of_week(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_c(ts)) + 1).cast("tinyint")


def calendar_columns(ts: str | Column = "payment_time", weekend_from: int = WEEKEND_FROM_V2,
                     advanced: bool = False) -> dict[str, Column]:
    """hour, day_of_week, day_of_month, month and the time-of-day flags."""
    t = _c(ts)
    hour = F.hour(t)
    dow = day_of_week(t)
    cols = {
        "hour": hour.cast("tinyint"),
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(t).cast("tinyint"),
        "month": F.month(t).cast("tinyint"),
        "is_weekend": flag(dow >= weekend_from),
        "is_night": flag(hour < 6),
        "is_business_hours": flag(hour.between(9, 17)),
    }
    if advanced:
        cols["is_late_night"] = flag((hour >= 22) | (hour < 6))
    return cols


def price_columns(price: str | Column = "price", installment: str | Column = "installment",
                  advanced: bool = False, band_width: float = 500.0) -> dict[str, Column]:
    """Price transforms and price/instalment flags.

    ``price_log`` is ln(1 + p) (null for p <= -1), ``price_sqrt`` is null for a
    negative price, and ``txn_per_price`` keeps the epsilon so a zero price
    gives 1e9 rather than an error.
    """
    p = _c(price)
    cols = {
        "price_log": F.log1p(p),
        "price_sqrt": F.when(p >= 0, F.sqrt(p)),
        "is_round_price": flag((p > 0) & ((p % 100) == 0)),
        "has_installment": flag(_c(installment) > 1),
        "txn_per_price": F.try_divide(F.lit(1.0), p + F.lit(EPS)),
    }
    if advanced:
        cols["is_micro_txn"] = flag(p < 50)
        cols["is_large_txn"] = flag(p > 5000)
        cols["price_band"] = F.floor(p / F.lit(band_width)).cast("double")
    return cols


def card_identifier(bin_number: str | Column = "bin_number",
                    last_four: str | Column = "last_four_digits") -> Column:
    """BIN and last four digits as unpadded decimal text joined by '_'; null if either is null."""
    return F.concat(_c(bin_number).cast("string"), F.lit("_"), _c(last_four).cast("string"))


def bin_prefix(n: int, bin_number: str | Column = "bin_number") -> Column:
    """First ``n`` characters of the BIN's decimal text."""
    return F.substring(_c(bin_number).cast("string"), 1, n)


def card_columns(card_type: str | Column = "card_type") -> dict[str, Column]:
    return {
        "card_identifier": card_identifier(),
        "bin_first_2": bin_prefix(2),
        "bin_first_4": bin_prefix(4),
        "is_foreign_card": flag(_c(card_type).isNull()),
    }


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / F.lit(86_400_000_000))) \
        .otherwise(-F.floor(-micros / F.lit(86_400_000_000))).cast("long")


def merchant_geo_columns(ts: str | Column = "payment_time", advanced: bool = False,
                         home_country: str = HOME_COUNTRY) -> dict[str, Column]:
    """Merchant age at payment time and cross-border / foreign-buyer flags.

    Comparisons are exact and null-propagating: a null city or country gives a
    null flag.
    """
    registered = F.try_to_timestamp(F.col("merchant_register_date"), F.lit(TIME_FORMAT))
    age = whole_days_between(registered, _c(ts))
    cols = {
        "merchant_age_days": age,
        "is_cross_border": flag(F.col("buyer_city") != F.col("merchant_city")),
        "is_foreign_buyer": flag(F.col("buyer_country") != F.lit(home_country)),
    }
    if advanced:
        cols["is_new_merchant"] = flag(age < 30)
    return cols
