"""Type-2 dimensions that late and corrected changes can still be merged into.

Versions alone forget records that changed nothing, and such a record matters once a late
one arrives before it. So the change records behind the versions are stored as well: the
last of each member and day. A delivery is merged by comparing it with these records. Only
members it affects are replayed from their records; the versions of all others are taken over
as they are.

Every merge is one committed run of a :class:`~tillroll.streaming.deliveries.DeliveryState`:
``records`` holds what a run added, ``versions`` the whole dimension after it. A merge that
stops halfway stays invisible and is done again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampNTZType

from tillroll.operators.history import daily_changes, replay
from tillroll.streaming.deliveries import DeliveryState


class LoggedDimension:
    """A stored dimension under ``root``, versioned by ``key`` over the ``tracked`` columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, tracked: Sequence[str]) -> None:
        self.state = DeliveryState(spark, root)
        self.key, self.tracked = key, list(tracked)
        member, values = schema[key], [schema[c] for c in tracked]
        self.records_schema = StructType(
            [member, StructField("day", DateType()), StructField("changed_at", TimestampNTZType()),
             StructField("delivery", LongType()), *values, StructField("affects", BooleanType())]
        )
        self.versions_schema = StructType(
            [member, StructField("effective_date", DateType()), StructField("end_date", DateType()), *values]
        )

    def start(self, rows: DataFrame, since: dt.date) -> None:
        """Give each row of ``rows``, one per member, a first version in force from ``since``."""
        first = F.lit(since).cast("date")
        records = rows.select(
            self.key, first.alias("day"), first.cast("timestamp_ntz").alias("changed_at"), F.lit(0).cast("long").alias("delivery"),
            *self.tracked, F.lit(True).alias("affects"),
        )
        self.state.write("records", records, 0)
        stored = self.state.read("records", self.records_schema, [0])
        self.state.write("versions", self._versions(stored), 0)
        self.state.commit(0, None)

    def merge(self, changes: DataFrame) -> bool:
        """Merge one delivery of change records; False if it holds nothing new.

        The last record of a member's day counts, and one with the same ``changed_at`` as a
        record delivered before replaces it. Repeated rows and rows without a key or
        ``changed_at`` change nothing. Merging a delivery again leaves all as it is.
        """
        committed = self.state.committed_runs()
        run = max(committed) + 1
        known = self._latest(self.state.read("records", self.records_schema, committed))
        usable = changes.where(F.col(self.key).isNotNull() & F.col("changed_at").isNotNull())
        new = daily_changes(usable, self.key, self.tracked, with_time=True)

        same = F.lit(True)
        for c in self.tracked:
            same &= F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}"))
        is_new_day = F.col("known.day").isNull()
        later = F.col("new.changed_at") > F.col("known.changed_at")
        corrects = (F.col("new.changed_at") == F.col("known.changed_at")) & ~same
        added = (
            new.alias("new")
            .join(known.alias("known"), [self.key, "day"], "left")
            .where(is_new_day | later | corrects)
            .select(
                self.key, "day", "new.changed_at", F.lit(run).cast("long").alias("delivery"),
                *(f"new.{c}" for c in self.tracked), (is_new_day | ~same).alias("affects"),
            )
        )
        self.state.write("records", added, run)
        added = self.state.read("records", self.records_schema, [run])
        if added.isEmpty():
            return False
        affected = added.where("affects").select(self.key).distinct()
        records = self.state.read("records", self.records_schema, [*committed, run])
        replayed = self._versions(self._latest(records.join(affected, self.key, "left_semi")))
        untouched = self.versions().join(affected, self.key, "left_anti")
        self.state.write("versions", untouched.unionByName(replayed), run)
        self.state.commit(run, None)
        return True

    def versions(self, run: int | None = None) -> DataFrame:
        """The dimension after its last merge, or after merge number ``run`` (0 is the start)."""
        run = max(self.state.committed_runs()) if run is None else run
        return self.state.read("versions", self.versions_schema, [run])

    def _latest(self, records: DataFrame) -> DataFrame:
        """The record in force for each member and day: the last one, as last delivered."""
        order = F.struct("changed_at", "delivery", *self.tracked)
        latest = records.groupBy(self.key, "day").agg(F.max(order).alias("latest"))
        return latest.select(self.key, "day", "latest.*")

    def _versions(self, records: DataFrame) -> DataFrame:
        return replay(records, self.key, self.tracked).select(*self.versions_schema.fieldNames())


def compared_versions(before: DataFrame, after: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """``after`` with ``change``: 'kept', 'revised' (same member and start, otherwise different) or 'new'."""
    same = F.col("after.end_date").eqNullSafe(F.col("before.end_date"))
    for c in tracked:
        same &= F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}"))
    change = F.when(F.col("before.effective_date").isNull(), "new").when(same, "kept").otherwise("revised")
    on = (F.col(f"after.{key}") == F.col(f"before.{key}")) & (F.col("after.effective_date") == F.col("before.effective_date"))
    return after.alias("after").join(before.alias("before"), on, "left").select("after.*", change.alias("change"))
