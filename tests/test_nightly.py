"""Nightly deliveries become visible whole or not at all."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans.nightly import TABLES, NightlyStore
from tillroll.schemas import SHOP_TRANSACTION_ITEMS, SHOP_TRANSACTIONS

AT = dt.datetime(2024, 5, 1)


def deliveries(spark, nights: dict[int, tuple[int, int]]) -> dict:
    """Made-up nights with as many orders and lines as given; quantity is missing in the rows counted second."""
    orders, lines = [], []
    for night, (good, bad) in nights.items():
        for i in range(good + bad):
            number = night * 1000 + i
            if i == 0:
                orders.append((f"TXN{number}", "CUST1", AT.date(), "10:00:00", "UPI", "x", Decimal(1), AT, night))
            else:
                lines.append((f"ITEM{number}", "TXN1", "PROD1", 1 if i < good else None, Decimal(1), None, Decimal(1), AT, night))
    return dict(zip(TABLES, (spark.createDataFrame(orders, SHOP_TRANSACTIONS), spark.createDataFrame(lines, SHOP_TRANSACTION_ITEMS))))


def visible(store: NightlyStore) -> dict[str, list[int]]:
    return {name: sorted(r.batch_id for r in store.published(name).collect()) for name in TABLES}


def test_publish_abort_and_rerun(spark, tmp_path):
    store = NightlyStore(spark, str(tmp_path / "nights"))
    nights = {1: (20, 0), 2: (19, 1), 3: (18, 2), 4: (1, 0)}
    first = store.publish(deliveries(spark, nights))
    rows = {r.batch_id: (r.rows_delivered, r.rows_bad, r.clean_pct, r.broken_rules, r.outcome) for r in first.collect()}
    missing = ["not_null:quantity"]
    assert rows == {
        1: (20, 0, 100.0, [], "published"), 2: (20, 1, 95.0, missing, "published"),
        3: (20, 2, 90.0, missing, "aborted"), 4: (1, 0, 100.0, [], "published"),
    }
    expected = {TABLES[0]: [1, 2, 4], TABLES[1]: [1] * 19 + [2] * 18}
    assert visible(store) == expected
    assert [(r.batch_id, r.broken_rules) for r in store.quarantine(TABLES[1]).collect()] == [(2, missing)]
    assert store.aborted(TABLES[0]).count() + store.aborted(TABLES[1]).count() == 20

    again = store.publish(deliveries(spark, nights | {5: (2, 0)}))
    assert again.count() == 5
    assert visible(store) == {TABLES[0]: [1, 2, 4, 5], TABLES[1]: expected[TABLES[1]] + [5]}


@pytest.mark.parametrize("stop_at", ["second table", "audit", "manifest"])
def test_a_stopped_run_leaves_nothing_visible(spark, tmp_path, monkeypatch, stop_at):
    store = NightlyStore(spark, str(tmp_path / "nights"))
    store.publish(deliveries(spark, {1: (3, 0)}))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop_at == "second table":
            path = store._path
            patch.setattr(store, "_path", lambda name: stop() if name == TABLES[1] else path(name))
        else:
            patch.setattr(store, {"audit": "_audit", "manifest": "_commit"}[stop_at], stop)
        with pytest.raises(RuntimeError):
            store.publish(deliveries(spark, {1: (3, 0), 2: (4, 0)}))
    assert visible(store) == {TABLES[0]: [1], TABLES[1]: [1, 1]}
    store.publish(deliveries(spark, {1: (3, 0), 2: (4, 0)}))
    assert visible(store) == {TABLES[0]: [1, 2], TABLES[1]: [1, 1, 2, 2, 2]}
