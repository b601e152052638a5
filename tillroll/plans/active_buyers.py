"""Distinct buyers of any period, from one stored summary per sale day.

A summary is a sketch of a day's customers of at most some ten kilobytes. Sketches merge, and a
customer in several of them counts once, so months, years or trailing windows are answered
without reading sales again. Adding the same lines twice changes no estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_key
from tillroll.sources.sinks import path_exists, write_table

#: Sketch size: 2^14 registers keep the standard error below one percent.
SKETCH_BITS = 14
#: Runs of 2^0 to 2^9 days are merged once and shared by all periods that contain them.
LEVELS = 10

DAILY = "day date, buyers binary"


def daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The stored sketches: day and buyers. A day has a row for each time that lines of it were added."""
    return spark.read.schema(DAILY).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], DAILY)


def add_lines(lines: DataFrame, root: str) -> None:
    """Summarise the buyers of further fact rows, also late ones of days that are stored already."""
    by_day = lines.groupBy("date_key").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    write_table(by_day.select(date_from_key(F.col("date_key")).alias("day"), "buyers"), root, mode="append")


def add_new_days(fact: DataFrame, root: str) -> None:
    """Summarise the fact's days after the last stored one; earlier days are neither read nor redone."""
    last = daily_buyers(fact.sparkSession, root).agg(F.max("day")).first()[0]
    if last is not None:
        fact = fact.where(F.col("date_key") > int(f"{last:%Y%m%d}"))
        if "sale_month" in fact.columns:
            fact = fact.where(F.col("sale_month") >= int(f"{last:%Y%m}"))
    add_lines(fact, root)


def _estimate(buyers: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(buyers)).cast("double")


def monthly_buyers(daily: DataFrame) -> DataFrame:
    """Estimated distinct buyers per year and month, from the daily sketches."""
    return daily.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        _estimate("buyers").alias("approx_unique_customers")
    )


def buyers_of_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day and last_day, both included) with their estimated distinct buyers, ``buyers``.

    Each period is put together from at most two runs of each power of two days, so a year
    takes about ten sketches instead of 365. A period without sales has 0 buyers.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    runs = (
        daily.select(F.unix_date("day").cast("long").alias("number"), "buyers", levels)
        .groupBy("level", F.floor(F.col("number") / F.pow(F.lit(2), "level")).alias("run"))
        .agg(F.hll_union_agg("buyers").alias("buyers"))
    )
    size = F.pow(F.lit(2), "level")
    split = periods.select("first_day", "last_day").distinct().select("*", levels)
    split = split.select(
        "first_day",
        "last_day",
        "level",
        F.ceil(F.unix_date("first_day") / size).alias("begin"),
        F.floor((F.unix_date("last_day") + 1) / size).alias("end"),
    )
    # an inner run of the next level takes whole pairs; what it can't take stands at the ends
    top = F.col("level") == LEVELS - 1
    odd_begin, odd_end = F.pmod("begin", F.lit(2)) == 1, F.pmod("end", F.lit(2)) == 1
    own = F.when(top, F.sequence("begin", F.col("end") - 1)).otherwise(
        F.array_compact(F.array_distinct(F.array(F.when(odd_begin, F.col("begin")), F.when(odd_end, F.col("end") - 1))))
    )
    needed = split.where("begin < end").select("first_day", "last_day", "level", F.explode(own).alias("run"))
    counted = needed.join(runs, ["level", "run"]).groupBy("first_day", "last_day").agg(_estimate("buyers").alias("buyers"))
    return periods.join(counted, ["first_day", "last_day"], "left").withColumn("buyers", F.coalesce("buyers", F.lit(0.0)))


def trailing_active_buyers(daily: DataFrame, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For each day from the first to the last sale, the buyers of the windows that end on it."""
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("last_day"))
    length = F.explode(F.array(*map(F.lit, windows))).alias("length")
    periods = days.select("last_day", length).withColumn("first_day", F.date_sub("last_day", F.col("length") - 1))
    found = buyers_of_periods(daily, periods)
    columns = [F.max(F.when(F.col("length") == n, F.col("buyers"))).alias(f"buyers_{n}d") for n in windows]
    return found.groupBy(F.col("last_day").alias("day")).agg(*columns)
