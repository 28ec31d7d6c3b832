"""Risk that spreads from known frauds along the links between emails and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.skew import ROWS_A_PART, copy_to_parts, deal, join_per_key, number_of_parts
from payrisk.sources.sinks import written
from payrisk.sources.tables import LABEL

ROUNDS = 20
# Rounds in one plan; then the risks are written and lineage ends.
ROUNDS_A_STEP = 5


def spread_risk(links: DataFrame, email: str = "buyer_email", card: str = "card_identifier", label: str = LABEL, rounds: int = ROUNDS,
                rows_a_part: int = ROWS_A_PART) -> DataFrame:
    """``kind`` ('email' or 'card'), ``entity`` and ``risk`` of every email and card that a payment in ``links`` ties together.

    Risk starts as the entity's own share of frauds.  In each round it becomes half that share plus half the mean risk, over
    the entity's payments, at the other end.  Payments are counted once per pair of email and card, so a
    round costs one row per pair, and both kinds move in the same join.
    """
    pairs = links.where(F.col(email).isNotNull() & F.col(card).isNotNull()).groupBy(email, card).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col(label) == 1).alias("frauds"))

    def end(kind: str, own: str, other_kind: str, other: str) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(own).alias("entity"), F.lit(other_kind).alias("other_kind"), F.col(other).alias("other"),
                        F.col("payments"), F.col("frauds"))

    ends = written(pairs.select(F.inline(F.array(end("email", email, "card", card), end("card", card, "email", email)))), "risk-links")
    nodes = written(ends.groupBy("kind", "entity").agg(
        (F.sum("frauds") / F.sum("payments")).alias("own"), F.sum("payments").alias("total"), F.count(F.lit(1)).alias("links")), "risk-shares")
    source = ["other_kind", "other"]
    sizes = nodes.select(F.col("kind").alias("other_kind"), F.col("entity").alias("other"), "links")
    dealt = written(deal(ends, sizes, source, "entity", "links", rows_a_part), "dealt-links")
    risk = nodes.select("kind", "entity", "links", F.col("own").alias("risk"))
    for done in range(1, rounds + 1):
        sent = copy_to_parts(risk.select(F.col("kind").alias("other_kind"), F.col("entity").alias("other"), "links", "risk"), number_of_parts("links", rows_a_part))
        received = dealt.join(sent, [*source, "_part"])
        means = received.groupBy("kind", "entity").agg(F.sum(F.col("payments") * F.col("risk")).alias("received"))
        risk = nodes.join(means, ["kind", "entity"]).select("kind", "entity", "links", (F.col("own") / 2 + F.col("received") / F.col("total") / 2).alias("risk"))
        if done % ROUNDS_A_STEP == 0 or done == rounds:
            risk = written(risk, "risks")
    return risk.select("kind", "entity", "risk")


def payment_risk(df: DataFrame, risk: DataFrame, email: str = "buyer_email", card: str = "card_identifier") -> DataFrame:
    """``email_risk`` and ``card_risk`` of each payment; null for an email or card that no link in ``risk`` knows."""
    out = df.select("payment_id", email, card)
    for kind, key in (("email", email), ("card", card)):
        known = risk.where(F.col("kind") == kind).select(F.col("entity").alias(key), F.col("risk").alias(f"{kind}_risk"))
        out = join_per_key(out, known, [key], "payment_id", "left")
    return out.select("payment_id", "email_risk", "card_risk")
