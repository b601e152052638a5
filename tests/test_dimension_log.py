"""Dimensions with stored change records: later deliveries equal one feed that holds them all."""

import datetime as dt
import os

import pytest

from tillroll.operators import history
from tillroll.plans import jobs
from tillroll.plans.dimension_log import LoggedDimension
from tillroll.schemas import CUSTOMER_CHANGES_FEED

from .conftest import data_root, duck
from .test_history import START, _feed_rows, _records, _Row, replay

TRACKED = list(history.CUSTOMER_TRACKED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_delivery_equals_one_feed(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in jobs.merge_second_change_delivery(spark, data_dir).collect()]
    expected = []
    for name, tracked, at in (("customer", TRACKED, "state"), ("product", list(history.PRODUCT_TRACKED), "price")):
        key = f"{name}_id"
        first, second = (
            [_Row(r) for r in _feed_rows(f"{data_dir}/{name}_changes_feed{part}.parquet", [key, "changed_at", *tracked])]
            for part in ("", "_2")
        )
        initial = _records(duck(data_dir), f"acc_{name}s")
        replaced = {(r[key], r["changed_at"]) for r in second}
        both = [r for r in first if (r[key], r["changed_at"]) not in replaced] + second
        place = 3 + tracked.index(at)
        before = {v[:2]: v for v in replay(initial, first, key, tracked)}
        for version in replay(initial, both, key, tracked):
            old = before.get(version[:2])
            change = "new" if old is None else "kept" if old == version else "revised"
            value = (version[place], None) if name == "customer" else (None, version[place])
            expected.append((name, *version[:3], *value, change))
    assert {"kept", "revised", "new"} == {r[-1] for r in rows}
    assert sorted(rows, key=str) == sorted(expected, key=str)


def change(customer, day, hour, city):
    """A change record made up for the test."""
    at = dt.datetime(2024, 1, day, hour)
    return (customer, at, "A", "B", None, "1", city, "S", "India", None, "address")


def test_late_corrected_and_repeated_records(spark, tmp_path, monkeypatch):
    dimension = LoggedDimension(spark, str(tmp_path / "customers"), CUSTOMER_CHANGES_FEED, "customer_id", TRACKED)
    first = [change("C1", 2, 9, "Pune"), change("C1", 5, 9, "Pune"), change("C2", 3, 9, "Agra"), change("C3", 3, 9, "Agra")]
    feed = lambda rows: spark.createDataFrame(rows, CUSTOMER_CHANGES_FEED)
    dimension.start(feed([change("C1", 1, 0, "Delhi"), change("C4", 1, 0, "Goa")]), START)
    assert dimension.merge(feed(first))
    # late: splits C1's version, which the record of the 5th then ends; corrected: C2; unchanged: C3
    second = [change("C1", 3, 9, "Surat"), change("C2", 3, 9, "Kochi"), change("C3", 3, 9, "Agra")] * 2

    replays = []
    versions = LoggedDimension._versions
    monkeypatch.setattr(LoggedDimension, "_versions", lambda self, rows: replays.append(rows) or versions(self, rows))
    assert dimension.merge(feed(second))
    assert {r.customer_id for r in replays[0].collect()} == {"C1", "C2"}

    found = {(r.customer_id, r.effective_date.day, r.end_date and r.end_date.day, r.city) for r in dimension.versions().collect()}
    assert found == {
        ("C1", 1, 2, "Delhi"), ("C1", 2, 3, "Pune"), ("C1", 3, 5, "Surat"), ("C1", 5, None, "Pune"),
        ("C2", 3, None, "Kochi"), ("C3", 3, None, "Agra"), ("C4", 1, None, "Goa"),
    }
    assert not dimension.merge(feed(second)) and not dimension.merge(feed(first[:2])) and not dimension.merge(feed([]))


def test_a_merge_that_stops_halfway_is_invisible(spark, tmp_path, monkeypatch):
    dimension = LoggedDimension(spark, str(tmp_path / "customers"), CUSTOMER_CHANGES_FEED, "customer_id", TRACKED)
    rows = spark.createDataFrame([change("C1", 2, 9, "Pune")], CUSTOMER_CHANGES_FEED)
    dimension.start(rows, START)
    changes = spark.createDataFrame([change("C1", 4, 9, "Agra")], CUSTOMER_CHANGES_FEED)

    def stop(run, last_batch):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(dimension.state, "commit", stop)
        with pytest.raises(RuntimeError):
            dimension.merge(changes)
    assert [r.city for r in dimension.versions().collect()] == ["Pune"]
    assert not dimension.merge(changes.limit(0)) and dimension.versions().count() == 1
    assert dimension.merge(changes)
    assert sorted(r.city for r in dimension.versions().collect()) == ["Agra", "Pune"]
