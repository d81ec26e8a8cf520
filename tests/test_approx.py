"""Approximate summaries stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from convene.operators import orders as O
from convene.plans import orders as PO
from convene.plans import survey as PS
from tests.oracle import duckdb_rows

CURRENT = """WITH cur AS (SELECT * FROM ticket_orders
                 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""


def test_buyers_per_event_within_5_percent(spark, sf001):
    approx = {(r.date_label, r.event_name): (r.n_orders, r.est_buyers) for r in PO.approx_buyers_per_event(spark, sf001).collect()}
    exact = {(r.date_label, r.event_name): (r.n_orders, r.n_buyers) for r in PO.event_buyer_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (n, est) in approx.items():
        n_exact, b = exact[k]
        assert n == n_exact
        assert est == b if b < 100 else abs(est - b) <= 0.05 * b


def test_top_buyers_bounds(spark, sf001):
    got = {r.email_address: r.est_share for r in PO.approx_top_buyers(spark, sf001).collect()}
    rows = duckdb_rows(CURRENT + """
        SELECT lower(customer.email_address), count(*) * 1.0 / (SELECT count(*) FROM cur)
        FROM cur WHERE customer.email_address IS NOT NULL GROUP BY 1""", sf001)
    share = dict(rows)
    assert all(share[e] >= 0.004 and abs(s - share[e]) <= 0.001 for e, s in got.items())
    assert {e for e, s in share.items() if s >= 0.005} <= set(got)
    assert "door.desk@venue-counter.example" in got


def test_order_size_quantiles_rank_error(spark, sf001):
    cur = O.current_orders(spark.read.parquet(f"{sf001}/ticket_orders.parquet"))
    sizes = {}
    for r in cur.select("store_id", O.tickets_per_order().alias("t")).collect():
        sizes.setdefault(r.store_id, []).append(r.t)
    for r in PO.approx_order_size_quantiles(spark, sf001).collect():
        values = sorted(sizes[r.store_id])
        n = len(values)
        assert r.n_orders == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_topic_counts_within_2_percent(spark, sf001):
    got = {r.topic: r.est_people for r in PS.approx_topic_counts(spark, sf001).collect()}
    want = dict(duckdb_rows("""
        WITH r AS (SELECT DISTINCT ON (row_id) * FROM survey_responses ORDER BY row_id),
        t AS (SELECT lower(email_address) AS k, unnest(string_split(topics_answer, ', ')) AS topic FROM r
              WHERE nullif(email_address, '') IS NOT NULL)
        SELECT topic, count(DISTINCT k) FROM t WHERE topic <> '' GROUP BY 1""", sf001))
    assert got.keys() == want.keys()
    for t, est in got.items():
        assert est == want[t] if want[t] < 100 else abs(est - want[t]) <= 0.02 * want[t]


def test_hot_buyer_share_is_exact_count(spark, sf001):
    cur = O.current_orders(spark.read.parquet(f"{sf001}/ticket_orders.parquet"))
    n = cur.count()
    hot = cur.where(F.lower("customer.email_address") == "door.desk@venue-counter.example").count()
    got = {r.email_address: r.est_share for r in PO.approx_top_buyers(spark, sf001).collect()}
    assert abs(got["door.desk@venue-counter.example"] - hot / n) < 1e-12
