"""A small made-up payment feed with the awkward cases of the real one.

Every value here is invented for the tests.  Three days around the
out-of-time cutoff, with: a hot email and a hot card in a burst (more than 10
payments within an hour), null emails and card digits, payments tied on the
second, payments just before and after midnight, late deliveries, repeated
identical deliveries and rows with a null or impossible time.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from payrisk.sources.tables import PAYMENTS_SCHEMA

_TEXT = {
    "payment_channel": "WEB", "payment_group": "PRODUCT", "payment_currency": "TRY", "payment_type": "CARD_PAYMENT",
    "card_type": "CREDIT_CARD", "card_family": "Fam", "card_association": "NET", "buyer_name": "Ann",
    "buyer_surname": "Lee", "buyer_gsm": "+900000000000", "buyer_city": "Izmir", "buyer_country": "Turkey",
    "merchant_register_date": "2024-01-01 00:00:00", "merchant_work_beginning_date": "2024-01-01",
    "merchant_type": "DIRECT", "merchant_company_type": "PERSONAL", "merchant_source_name": "WEB_SIGNUP",
    "merchant_segment": "LONG_TAIL", "merchant_city": "Izmir", "merchant_onboarding_source": "ORGANIC",
}


def feed_rows(n: int = 400, seed: int = 7) -> list[dict]:
    """Rows in delivery order."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 8, 31, 0, 0, 0)
    emails = ["hot@example.test", "a@example.test", "b@example.test", " A@example.test", None, "c@example.test"]
    rows = []
    for i in range(n):
        if i < 40:  # a burst: one email and one card, many payments within an hour
            t = start + dt.timedelta(hours=23, minutes=30, seconds=rng.randrange(0, 3600))
            email, bin_no, last4 = "hot@example.test", 411111, 1111
        else:
            t = start + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
            email = rng.choice(emails)
            bin_no, last4 = rng.choice([(411111, 1111), (540000, 42), (540000, None), (650000, 9999)])
        if i % 25 == 0 and rows:  # tie on the second with the previous payment
            t = dt.datetime.strptime(rows[-1]["payment_date"], "%Y-%m-%d %H:%M:%S")
        row = {f.name: None for f in PAYMENTS_SCHEMA.fields}
        row.update(_TEXT)
        row.update({
            "payment_id": 1000 + i, "payment_date": t.strftime("%Y-%m-%d %H:%M:%S"),
            "is_fraud_transaction": 1 if rng.random() < 0.15 else 0, "price": round(rng.uniform(0, 900), 2),
            "installment": rng.choice([1, 1, 3]), "is_threeds": rng.choice([0, 1]), "payment_source_id": 7,
            "bin_number": bin_no, "last_four_digits": last4, "buyer_email": email,
            "merchant_id": rng.choice([1, 1, 1, 2, 3]), "blockage_day_count": 3, "settlement_period": 1,
        })
        rows.append(row)
    rows.sort(key=lambda r: r["payment_date"])
    # late deliveries: move some rows up to 30 hours later in the file
    for _ in range(12):
        i = rng.randrange(0, len(rows) - 40)
        rows.insert(min(len(rows), i + rng.randrange(5, 40)), rows.pop(i))
    # repeated identical deliveries, and rows without a usable time
    for i in (5, 50, 200):
        rows.append(dict(rows[i]))
    bad = dict(rows[10], payment_id=9001, payment_date=None)
    worse = dict(rows[11], payment_id=9002, payment_date="0000-00-00 00:00:00")
    return rows + [bad, worse]


def write_feed(folder: str, parts: int = 1, n: int = 400) -> str:
    """Write the rows as ``payments.parquet`` (parts == 1) or as ``parts`` files in delivery order."""
    rows = feed_rows(n)
    table = pa.Table.from_pylist(rows, schema=pa.schema(
        [(f.name, pa.int64() if f.dataType.typeName() == "long" else
          pa.float64() if f.dataType.typeName() == "double" else pa.string()) for f in PAYMENTS_SCHEMA.fields]))
    os.makedirs(folder, exist_ok=True)
    if parts == 1:
        pq.write_table(table, os.path.join(folder, "payments.parquet"))
    else:
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"payments-{i:04d}.parquet"))
    return folder
