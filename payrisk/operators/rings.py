"""Fraud rings: emails and cards tied together by fraudulent payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.components import connected_components
from payrisk.sources.sinks import written
from payrisk.sources.tables import LABEL

EMAIL, CARD = "email", "card"


def fraud_rings(df: DataFrame, email: str = "buyer_email", card: str = "card_identifier", label: str = LABEL) -> DataFrame:
    """One row per email and card of a ring, with the ring's size and the payments it touches.

    Payments are first counted per pair of email and card, so a guest address or a shared card is one
    row per partner rather than one per payment when the pairs are joined with the rings.
    """
    def node(kind: str, value: str) -> F.Column:
        return F.concat(F.lit(f"{kind}:"), F.col(value))

    pairs = written(df.groupBy(email, card).agg(F.count(F.lit(1)).alias("payments"), F.count_if(F.col(label) == 1).alias("frauds"),
                                                F.min(F.when(F.col(label) == 1, F.col("payment_id"))).alias("first_fraud")), "email-card-pairs")
    pairs = pairs.select(node(EMAIL, email).alias(EMAIL), node(CARD, card).alias(CARD), "payments", "frauds", "first_fraud")
    links = pairs.where((F.col("frauds") > 0) & F.col(EMAIL).isNotNull() & F.col(CARD).isNotNull())
    members = written(connected_components(links.select(F.col(EMAIL).alias("a"), F.col(CARD).alias("b"))), "ring-members")

    def ring_of(kind: str) -> DataFrame:
        return members.select(F.col("node").alias(kind), F.col("root").alias(f"{kind}_ring"))

    fraud = links.join(ring_of(EMAIL), EMAIL).groupBy(F.col("email_ring").alias("root")).agg(
        F.min("first_fraud").alias("ring_id"), F.sum("frauds").alias("ring_frauds"))
    is_email = F.col("node").startswith(f"{EMAIL}:")
    size = members.groupBy("root").agg(F.count_if(is_email).alias("ring_emails"), F.count_if(~is_email).alias("ring_cards"))
    touched = pairs.join(ring_of(EMAIL), EMAIL, "left").join(ring_of(CARD), CARD, "left")
    rings = F.array_distinct(F.array_compact(F.array("email_ring", "card_ring")))
    touched = touched.select(F.explode(rings).alias("root"), "payments").groupBy("root").agg(F.sum("payments").alias("ring_payments"))
    return members.join(fraud.join(size, "root").join(touched, "root"), "root").select(
        F.when(is_email, EMAIL).otherwise(CARD).alias("entity_type"), F.expr("substring(node, instr(node, ':') + 1)").alias("entity"),
        "ring_id", "ring_emails", "ring_cards", "ring_frauds", "ring_payments")
