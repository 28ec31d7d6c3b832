"""Jobs that write tables: encoders, ingest, split tables, precision tuning."""

from __future__ import annotations

import duckdb
import pytest

from payrisk.jobs import encoding as ej
from payrisk.plans import ingest, precision
from payrisk.plans.features import build_features
from payrisk.plans.ingest import split_payments
from payrisk.plans.separation import separation_analysis
from payrisk.sources.tables import PAYMENT_COLUMNS, load_payments, read_payments
from tests.oracle import assert_matches


def test_fit_label_encoders_match_sql(spark, sf_mid):
    assert_matches(ej.fit_label_encoders(spark, sf_mid), ej.FIT_LABEL_ENCODERS_SQL, sf_mid, key=["feature", "level"])


def test_apply_label_encoders_match_sql(spark, sf_mid):
    assert_matches(ej.apply_label_encoders(spark, sf_mid), ej.APPLY_LABEL_ENCODERS_SQL, sf_mid, key=["payment_id"])


def test_dictionary_coverage_matches_sql(spark, sf_mid):
    assert_matches(ej.dictionary_coverage(spark, sf_mid), ej.DICTIONARY_COVERAGE_SQL, sf_mid, key=["feature"])


def test_ingest_payments_laws(spark, sf_mid):
    out = ingest.ingest_payments(spark, sf_mid)
    again = ingest.ingest_payments(spark, sf_mid)
    con = duckdb.connect()
    path = f"{sf_mid}/payments.parquet"
    distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchone()[0]
    rejected = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}') WHERE try_strptime(payment_date, "
        "'%Y-%m-%d %H:%M:%S') IS NULL OR is_fraud_transaction NOT IN (0, 1) OR price IS NULL OR price < 0"
    ).fetchone()[0]
    n = out.count()
    assert n + rejected == distinct
    assert out.select("payment_id").distinct().count() == n
    assert again.count() == n and again.exceptAll(out).count() == 0
    assert len(out.columns) == 33 and dict(out.dtypes)["payment_date"] == "timestamp"


def test_ingest_model_scores_laws(spark, sf_mid):
    out = ingest.ingest_model_scores(spark, sf_mid)
    con = duckdb.connect()
    path = f"{sf_mid}/model_scores.parquet"
    good = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}') WHERE fraud_probability "
                       "BETWEEN 0 AND 1 AND final_prediction IN (0, 1)").fetchone()[0]
    assert out.count() == good == out.select("payment_id", "model_version").distinct().count()


def test_write_time_split_every_payment_once(spark, sf_mid):
    out = ingest.write_time_split(spark, sf_mid)
    n = out.count()
    assert out.select("payment_id").distinct().count() == n
    assert {r.split for r in out.select("split").distinct().collect()} == {"train", "test"}


def test_optimize_precision_threshold_per_version(spark, sf_mid):
    out = precision.optimize_precision(spark, sf_mid)
    per = out.groupBy("model_version").agg({"optimized_threshold": "max"}).collect()
    mins = out.groupBy("model_version").agg({"optimized_threshold": "min"}).collect()
    assert sorted(per) == sorted(mins) or [r[1] for r in sorted(per)] == [r[1] for r in sorted(mins)]
    bad = out.filter("(fraud_probability >= optimized_threshold) != (optimized_prediction = 1)").count()
    assert bad == 0
    from payrisk.jobs import decisions
    chosen = {r.model_version: r.threshold for r in decisions.precision_target_threshold(spark, sf_mid).collect()}
    got = {r.model_version: r.optimized_threshold for r in out.select("model_version", "optimized_threshold")
           .distinct().collect()}
    assert got.keys() == chosen.keys()
    for k in got:
        assert got[k] == pytest.approx(chosen[k]) or got[k] <= chosen[k]


def test_csv_ingest_finds_columns_by_name_and_quarantines_misfits(spark, tmp_path):
    """Made-up rows with quoted signs and line breaks, a misplaced text and a repeated row."""
    (tmp_path / "payments.csv").mkdir()
    other = [c for c in PAYMENT_COLUMNS if c not in ("payment_id", "payment_date", "is_fraud_transaction", "price", "buyer_name", "buyer_city")]
    head = ",".join(["price", "buyer_name", "buyer_city", *other, "payment_date", "is_fraud_transaction", "payment_id"])
    rows = ['12.5,"a ""b"", c\nd", x ,{o},2024-09-01 10:00:00,0,1', '12.5,"a ""b"", c\nd", x ,{o},2024-09-01 10:00:00,0,1',
            'cheap,,"",{o},2024-09-01 10:00:00,0,2', '3,,"",{o},2024-09-01 10:00:00,1,3', '-3,,"",{o},2024-09-01 10:00:00,1,4', '3,,"",{o},soon,1,5']
    text = "\n".join([head, *(r.format(o="," * (len(other) - 1)) for r in rows)])
    (tmp_path / "payments.csv" / "part.csv").write_text(text + "\n", encoding="utf-8")
    out = {r.payment_id: r for r in ingest.ingest_payments_csv(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 3} and (out[1].buyer_name, out[1].buyer_city, out[1].price) == ('a "b", c\nd', " x ", 12.5)
    assert (out[3].buyer_name, out[3].buyer_city, out[3].bin_number) == (None, "", None)


def test_rejected_payments_are_told_apart_before_any_shuffle(spark, sf_small):
    raw = read_payments(spark, sf_small)
    accepted, rejected = split_payments(raw.unionByName(raw))
    assert accepted.count() + rejected.count() == raw.select("payment_id").distinct().count()
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan[:plan.index("Exchange")]


def test_wide_payment_rows_meet_all_feature_families_at_once(spark, sf_small):
    node = build_features(load_payments(spark, sf_small), "advanced")._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert "Join" not in node.left().toString()


def test_separation_analysis_returns_the_rankings_it_wrote(spark, sf_small):
    out = separation_analysis(spark, sf_small)
    assert all("_ranking/" in f for f in out.inputFiles())
    assert {r.test for r in out.collect()} == {"anova", "chi_square"}
