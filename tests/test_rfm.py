"""RFM scores: bounded, monotone in each metric, and quintiles of roughly equal size."""

from __future__ import annotations

from collections import Counter

from tillroll.plans import jobs


def test_rfm_scores_are_monotone_and_balanced(spark, sf001):
    rows = jobs.rfm_scores(spark, sf001).collect()
    buyers = jobs.star_of(spark, sf001).fact.select("customer_id").distinct().count()
    assert len(rows) == buyers
    for key in ("r_score", "f_score", "m_score"):
        assert {r[key] for r in rows} <= {1, 2, 3, 4, 5}
    by_money = sorted(rows, key=lambda r: r["monetary"])
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(by_money, by_money[1:]) if a["monetary"] < b["monetary"])
    by_recency = sorted(rows, key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_recency, by_recency[1:]) if a["recency_days"] < b["recency_days"])
    sizes = Counter(r["m_score"] for r in rows)
    assert all(abs(n - len(rows) / 5) <= 0.02 * len(rows) + 2 for n in sizes.values())
    assert {r["rfm_segment"] for r in rows} <= {"Champions", "Loyal", "New", "At Risk", "Lost", "Regular"}
