"""Fraud rings and spreading risk over the payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.common import VALID_PAYMENTS_SQL, payments
from payrisk.operators import graph_risk, rings
from payrisk.sources.tables import cutoff_time


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of emails and cards tied together by fraudulent payments, one row per member."""
    return rings.fraud_rings(payments(spark, data_dir))


FRAUD_RINGS_SQL = VALID_PAYMENTS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, l AS (SELECT payment_id, 'email:' || buyer_email AS e, 'card:' || card_identifier AS c FROM v
        WHERE is_fraud_transaction = 1 AND buyer_email IS NOT NULL AND card_identifier IS NOT NULL),
edges AS (SELECT e AS a, c AS b FROM l UNION SELECT c, e FROM l),
reach AS (SELECT a, a AS b FROM edges UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a),
m AS (SELECT a AS node, min(b) AS root FROM reach GROUP BY 1),
f AS (SELECT root, min(payment_id) AS ring_id, count(*) AS ring_frauds FROM l JOIN m ON m.node = l.e GROUP BY 1),
s AS (SELECT root, count(*) FILTER (WHERE node LIKE 'email:%') AS ring_emails, count(*) FILTER (WHERE node LIKE 'card:%') AS ring_cards FROM m GROUP BY 1),
t AS (SELECT root, count(DISTINCT payment_id) AS ring_payments FROM v
      JOIN m ON m.node = 'email:' || buyer_email OR m.node = 'card:' || card_identifier GROUP BY 1)
SELECT split_part(node, ':', 1) AS entity_type, substr(node, position(':' IN node) + 1) AS entity,
  ring_id, ring_emails, ring_cards, ring_frauds, ring_payments
FROM m JOIN f USING (root) JOIN s USING (root) JOIN t USING (root)
"""


def graph_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each later payment's email and card, spread from frauds before the cutoff along shared cards and emails."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "buyer_email", "card_identifier", "is_fraud_transaction")
    risk = graph_risk.spread_risk(p.where(F.col("payment_time") < cutoff_time()))
    return graph_risk.payment_risk(p.where(F.col("payment_time") >= cutoff_time()), risk)
