"""Structured Streaming loaders over arriving order lines and headers.

Both feeds are read as streams (files landing in arrival order) and unioned
into one stream; every micro-batch is applied to the committed delivery state
of :mod:`tillroll.streaming.deliveries` with the micro-batch id as run id. The
stream's checkpoint records which files each micro-batch read, and the state
records which micro-batches committed, so a restart replays at most the last
micro-batch, whose re-application is skipped or overwrites its own partition:
every line is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from tillroll.functions.money import line_total
from tillroll.plans.incremental import INCREMENTAL_FACT, fact_from_matched
from tillroll.schemas import SHOP_TRANSACTION_ITEMS
from tillroll.streaming.deliveries import HEADER_COLUMNS, LINE_COLUMNS, DeliveryState, apply_deliveries

LINE_KIND, HEADER_KIND = "line", "header"


def read_arrivals(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of Parquet files landing under ``folder`` (any depth).

    A micro-batch takes all files that are new, or the ``files_per_batch`` oldest of them.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deliveries_stream(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One stream of both feeds, each row tagged with its kind."""
    return lines.withColumn("_kind", F.lit(LINE_KIND)).unionByName(
        headers.withColumn("_kind", F.lit(HEADER_KIND)), allowMissingColumns=True
    )


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = batch.where(F.col("_kind") == LINE_KIND).select(*LINE_COLUMNS)
    headers = batch.where(F.col("_kind") == HEADER_KIND).select(*HEADER_COLUMNS)
    return lines, headers


def _start(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_fact_ingest(
    spark: SparkSession,
    stream: DataFrame,
    state_root: str,
    checkpoint: str,
    customer_ids: DataFrame,
    products: DataFrame,
    available_now: bool = True,
) -> StreamingQuery:
    """Load arriving lines into the sales fact exactly once per item id (rules of the incremental load)."""
    state = DeliveryState(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            lines, headers = _split(batch)

            def write_fact(matched: DataFrame, run: int) -> None:
                state.write("fact", fact_from_matched(matched, customer_ids, products), run)

            apply_deliveries(state, epoch, lines, headers, on_matched=write_fact)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, handle, available_now, "fact_ingest")


def ingested_fact(spark: SparkSession, state_root: str) -> DataFrame:
    return DeliveryState(spark, state_root).read("fact", INCREMENTAL_FACT)


DAILY_PARTS = StructType(
    [
        StructField("sale_date", DateType()),
        StructField("lines", LongType()),
        StructField("revenue", DecimalType(22, 2)),
        StructField("late_lines", LongType()),
    ]
)


def daily_revenue_parts(matched: DataFrame, allowed_lateness_days: int = 7) -> DataFrame:
    """Per sale date: on-time lines and revenue, and late lines, of one run's matched lines.

    A line is late when the later of its own and its header's load time is at
    or after midnight starting ``sale date + allowed_lateness_days + 1``.
    """
    d = F.col("header_transaction_date")
    usable = matched.where(F.col("line_total").isNotNull() & d.isNotNull())
    cutoff = F.date_add(d, allowed_lateness_days + 1).cast("timestamp_ntz")
    late = F.greatest(F.col("loaded_at"), F.col("header_loaded_at")) >= cutoff
    return usable.groupBy(d.alias("sale_date")).agg(
        F.count_if(~late).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~late, F.col("line_total"))), F.lit(0)).cast(DecimalType(22, 2)).alias("revenue"),
        F.count_if(late).cast("bigint").alias("late_lines"),
    )


def start_daily_revenue(
    spark: SparkSession,
    stream: DataFrame,
    state_root: str,
    checkpoint: str,
    allowed_lateness_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Revenue per sale date from arriving lines and headers, dropping (and counting) late lines."""
    state = DeliveryState(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            lines, headers = _split(batch)

            def write_parts(matched: DataFrame, run: int) -> None:
                state.write("daily", daily_revenue_parts(matched, allowed_lateness_days), run)

            apply_deliveries(state, epoch, lines, headers, on_matched=write_parts)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, handle, available_now, "daily_revenue")


def daily_revenue(spark: SparkSession, state_root: str) -> DataFrame:
    """The committed daily revenue: per-run parts summed per sale date."""
    parts = DeliveryState(spark, state_root).read("daily", DAILY_PARTS)
    return parts.groupBy("sale_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(DecimalType(22, 2)).alias("revenue"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


QUALITY_PARTS = StructType(
    [
        StructField("load_date", DateType()),
        StructField("lines", LongType()),
        StructField("null_required", LongType()),
        StructField("invalid_quantity", LongType()),
        StructField("invalid_discount", LongType()),
        StructField("line_total_mismatch", LongType()),
        StructField("repeated_item_ids", LongType()),
    ]
)


def quality_parts(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Per load date: arrivals and rule counts of one run's line rows.

    A row is a repeat when its item id arrived in an earlier run, or an
    earlier-loaded row of this run carries it. Repeats are found by one
    aggregation per item id (earliest load, row count) joined back, so an item
    id sent many times costs one row per partition before the shuffle.
    """
    rows = batch.select(*LINE_COLUMNS)
    firsts = rows.groupBy("item_id").agg(F.min("loaded_at").alias("_first_at"))
    marked = (
        rows.join(firsts, "item_id", "left")
        .join(seen.withColumn("_seen", F.lit(True)), "item_id", "left")
    )
    # Exact repeats of the first row share its load time: all but one of them count as repeats.
    per_first = marked.where(F.col("loaded_at") == F.col("_first_at")).groupBy(
        "item_id", F.to_date("loaded_at").alias("load_date")
    ).agg(F.count(F.lit(1)).alias("_n"), F.max("_seen").alias("_was_seen"))
    first_repeats = per_first.groupBy("load_date").agg(
        F.sum(F.when(F.col("_was_seen"), F.col("_n")).otherwise(F.col("_n") - 1)).alias("_first_repeats")
    )
    expected = line_total(F.col("quantity"), F.col("unit_price"), F.col("discount_percentage"))
    required_null = (
        F.col("item_id").isNull() | F.col("transaction_id").isNull() | F.col("product_id").isNull()
        | F.col("quantity").isNull() | F.col("line_total").isNull()
    )
    counts = marked.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(required_null).alias("null_required"),
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
        F.count_if((F.col("discount_percentage") < 0) | (F.col("discount_percentage") > 100)).alias("invalid_discount"),
        F.count_if(F.col("line_total") != expected).alias("line_total_mismatch"),
        F.count_if(F.col("loaded_at") > F.col("_first_at")).alias("_later_rows"),
    )
    return counts.join(first_repeats, "load_date", "left").select(
        "load_date", "lines", "null_required", "invalid_quantity", "invalid_discount", "line_total_mismatch",
        (F.col("_later_rows") + F.coalesce(F.col("_first_repeats"), F.lit(0))).cast("bigint").alias(
            "repeated_item_ids"
        ),
    )


def start_quality_monitor(
    spark: SparkSession,
    lines_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running rule counts of arriving lines per load day, restartable from the checkpoint."""
    state = DeliveryState(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch in state.committed_runs():
            return
        memory = state.memory()
        batch.persist()
        try:
            seen = memory.earlier("seen_ids")
            state.write("quality", quality_parts(batch, seen), epoch)
            new_ids = batch.select("item_id").where(F.col("item_id").isNotNull()).distinct()
            memory.add("seen_ids", new_ids.join(seen, "item_id", "left_anti"))
            state.commit(epoch, None, memory)
        finally:
            batch.unpersist()

    return _start(lines_stream, checkpoint, handle, available_now, "quality_monitor")


def quality_counts(spark: SparkSession, state_root: str) -> DataFrame:
    parts = DeliveryState(spark, state_root).read("quality", QUALITY_PARTS)
    return parts.groupBy("load_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in QUALITY_PARTS.fieldNames() if c != "load_date"]
    )


__all__ = [
    "HEADER_KIND", "LINE_KIND", "daily_revenue", "deliveries_stream", "ingested_fact",
    "quality_counts", "read_arrivals", "start_daily_revenue", "start_fact_ingest", "start_quality_monitor",
]
