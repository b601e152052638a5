"""Batch pipeline: stage the raw feeds, check them, clean them, model the star.

Each layer is written once and read back by the next, so reports never
recompute the cleansing, lineage is cut at every layer (a lost executor only
recomputes the current layer), and a rerun replaces each layer rather than
appending to it. A stage that raises stops the run; later stages do not run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions import dates, keys, money, text
from tillroll.functions.dates import ntz_literal
from tillroll.functions.keys import require_unique_keys
from tillroll.operators import aggregates, cleanse, quality, warehouse as star_tables
from tillroll.operators.cleanse import DUPLICATE_KEY, ORPHAN, REFERENCES, Production, flag_orphans, keyed_rows
from tillroll.operators.cleanse import production_counts, rejected_before_references, require_row_rules, unknown_references
from tillroll.operators.warehouse import DEFAULT_AS_OF, FACT_COLUMNS, SALE_FIELDS, Star, build_star, fact_keys
from tillroll.plans import reports
from tillroll.schemas import CORE_FEEDS, DELIVERY_COLUMNS, FEED_SCHEMAS, PRIMARY_KEYS
from tillroll.session import rebuild_settings, shared_dir
from tillroll.sources.feeds import Feeds, feed_path, file_digests, read_feed, read_feeds
from tillroll.sources.sinks import path_exists, read_csv, write_csv, write_json, write_table

LOAD_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_stored bigint, status string, error string"


def reason(exc: Exception) -> str:
    """Kind and first line of an error, as reports name it."""
    return f"{type(exc).__name__}: {exc}".splitlines()[0]


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 4) -> list[object]:
    """Run independent Spark actions from driver threads; results in task order.

    Spark schedules the jobs of one session side by side, so independent table
    writes overlap instead of queueing stage after stage. The first failure is
    raised after every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]


def stage_raw_tables(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    staged_at: dt.datetime,
) -> DataFrame:
    """Copy each raw feed, read with its declared schema, into a staging table.

    Every row lands unchanged (nulls, repeats and repeated keys included) with
    ``staged_at`` added; a rerun overwrites. A missing or unreadable feed is
    reported as failed and does not stop the others. Returns the load report,
    which is also written, with the reason of each failure, as JSON under
    ``staging_dir/_load_report``.
    """

    def stage(name: str) -> tuple[str, int, int, str, str | None]:
        target = os.path.join(staging_dir, name)
        try:
            source = read_feed(spark, raw_dir, name)
            observation = Observation(f"read_{name}")
            staged = source.observe(observation, F.count(F.lit(1)).alias("rows")).withColumn(
                "staged_at", ntz_literal(staged_at)
            )
            write_table(staged, target)
            rows_read = int(observation.get["rows"])
            rows_stored = spark.read.parquet(target).count()
            if rows_read != rows_stored:
                return name, rows_read, rows_stored, "failed", "rows stored differ from rows read"
            return name, rows_read, rows_stored, "success", None
        except Exception as exc:
            return name, 0, 0, "failed", reason(exc)

    report = run_concurrently([lambda n=name: stage(n) for name in CORE_FEEDS])
    df = spark.createDataFrame(report, LOAD_REPORT_SCHEMA)
    write_json(df, os.path.join(staging_dir, "_load_report"))
    return df.drop("error")


def read_staged(spark: SparkSession, staging_dir: str) -> Feeds:
    """Staged feeds in their declared shape (``staged_at`` left aside)."""

    def one(name: str) -> DataFrame:
        cols = [f.name for f in FEED_SCHEMAS[name].fields]
        return spark.read.parquet(os.path.join(staging_dir, name)).select(*cols)

    return Feeds(*(one(n) for n in CORE_FEEDS))


def clean_to_production(
    spark: SparkSession,
    feeds: Feeds,
    production_dir: str,
    now: dt.datetime,
    stop_on_violation: bool = False,
) -> DataFrame:
    """Write the four production tables and the quarantine; return counts per outcome.

    Parents are written first, so children check references against the stored parents. Each
    table is written once, with one row per key, ``created_at``, ``updated_at`` and, as its
    partition column, the ``outcome``: :func:`read_accepted` reads the production table from it.
    The customers that orders name and that weren't accepted go to ``unknown_references``.
    Accepted lines also hold the :data:`~tillroll.operators.warehouse.SALE_FIELDS` found with
    their order and product. The quarantine (table_name, record_id, reason) lists every rejected
    row. The output folder must differ from the input's; accepted plus
    rejected rows equal the collapsed input. With ``stop_on_violation`` a row that
    breaks a row rule raises ``ValueError`` before anything is written.
    """
    if stop_on_violation:
        require_row_rules(feeds)
    staged = feeds.by_name()
    stamp = ntz_literal(now)

    def write_rows(name: str) -> None:
        rows = keyed_rows(name, staged[name])
        parents = []
        for column, parent, parent_key in REFERENCES.get(name, ()):
            accepted = read_accepted(spark, production_dir, parent)
            if name == "shop_transaction_items":
                parents.append((column, accepted.select(parent_key, *SALE_FIELDS[parent])))
                continue
            folder = os.path.join(production_dir, "unknown_references", name, column)
            write_table(unknown_references(staged[name], column, accepted, parent_key), folder)
            unknown = spark.read.schema(StructType([FEED_SCHEMAS[name][column]])).parquet(folder)
            unknown = unknown.select(F.col(column).alias("_unknown"))
            rows = rows.join(unknown, F.col(column) == F.col("_unknown"), "left")
            orphan = F.col("_unknown").isNotNull() | F.col(column).isNull()
            rows = rows.withColumn("reason", F.coalesce("reason", F.when(orphan, ORPHAN))).drop("_unknown")
        if parents:
            rows = flag_orphans(rows, parents)
        rows = rows.withColumns({"created_at": stamp, "updated_at": stamp, "outcome": F.coalesce("reason", F.lit(ACCEPTED))})
        write_table(rows.drop("reason"), os.path.join(production_dir, name), partition_by=["outcome"])

    def rejected(name: str) -> DataFrame:
        key = F.col(PRIMARY_KEYS[name]).alias("record_id")
        stored = read_outcomes(spark, production_dir, name)
        orphans = stored.where(F.col("outcome") == ORPHAN).select(key, F.lit(ORPHAN).alias("reason"))
        # Read from their own folder, whose size tells Spark whether to broadcast them.
        folder = os.path.join(production_dir, name, f"outcome={DUPLICATE_KEY}")
        duplicate_keys = stored.where("false")
        if path_exists(spark, folder):
            duplicate_keys = spark.read.schema(stored.schema).parquet(folder)
        others = rejected_before_references(name, staged[name], duplicate_keys).select(key, "reason")
        return orphans.unionByName(others).select(F.lit(name).alias("table_name"), "record_id", "reason")

    with rebuild_settings(spark):
        for level in (("shop_customers", "shop_products"), ("shop_transactions",), ("shop_transaction_items",)):
            run_concurrently([lambda n=name: write_rows(n) for name in level])
        write_table(reduce(DataFrame.unionByName, map(rejected, CORE_FEEDS)), os.path.join(production_dir, "quarantine"))
    return production_counts(read_production_labels(spark, production_dir))


ACCEPTED = "accepted"


def read_outcomes(spark: SparkSession, production_dir: str, name: str) -> DataFrame:
    """One row per key of a written production table, with its ``outcome``: 'accepted', 'orphan' or 'duplicate_key'."""
    schema = StructType([f for f in FEED_SCHEMAS[name].fields if f.name not in DELIVERY_COLUMNS])
    if name == "shop_transaction_items":
        for parent, fields in SALE_FIELDS.items():
            schema = StructType(schema.fields + [FEED_SCHEMAS[parent][field] for field in fields])
    schema = schema.add("created_at", "timestamp_ntz").add("updated_at", "timestamp_ntz").add("outcome", "string")
    return spark.read.schema(schema).parquet(os.path.join(production_dir, name))


def read_accepted(spark: SparkSession, production_dir: str, name: str) -> DataFrame:
    """A written production table: its accepted rows."""
    return read_outcomes(spark, production_dir, name).where(F.col("outcome") == ACCEPTED).drop("outcome")


def read_production_labels(spark: SparkSession, production_dir: str) -> Production:
    """The reasons of all collapsed rows, from what was written (accepted tables + quarantine)."""
    quarantine = spark.read.parquet(os.path.join(production_dir, "quarantine"))
    labelled = {}
    for name in CORE_FEEDS:
        accepted = read_accepted(spark, production_dir, name).select(F.lit(None).cast("string").alias("reason"))
        rejected = quarantine.where(F.col("table_name") == name).select("reason")
        labelled[name] = accepted.unionByName(rejected)
    return Production(keyed={}, labelled=labelled)


def read_production(spark: SparkSession, production_dir: str) -> Production:
    """Written production tables as a :class:`Production` whose rows are all accepted."""
    accepted = {name: read_accepted(spark, production_dir, name).drop("created_at", "updated_at") for name in CORE_FEEDS}
    labelled = {name: df.withColumn("reason", F.lit(None).cast("string")) for name, df in accepted.items()}
    return Production(keyed=accepted, labelled=labelled, references_checked=True)


STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "dim_payment_method", "fact_sales")


def write_star(star: Star, warehouse_dir: str) -> None:
    """Write the dimensions and the fact (partitioned by sale month), side by side."""
    # Rebalancing by month before the partitioned write gives few files a month,
    # and splits large months by their measured size. Surrogate keys follow from the
    # ids, so they are computed after the rows have moved.
    surrogates = fact_keys()
    fact = star.fact.drop(*surrogates).withColumn("sale_month", (F.col("date_key") / 100).cast("int"))
    fact = fact.hint("rebalance", F.col("sale_month")).withColumns(surrogates).select(*FACT_COLUMNS, "sale_month")
    run_concurrently(
        [
            lambda: write_table(fact, os.path.join(warehouse_dir, "fact_sales"), partition_by=["sale_month"]),
            lambda: write_table(star.customers, os.path.join(warehouse_dir, "dim_customers")),
            lambda: write_table(star.products, os.path.join(warehouse_dir, "dim_products")),
            lambda: write_table(star.dates, os.path.join(warehouse_dir, "dim_date")),
            lambda: write_table(star.payment_methods, os.path.join(warehouse_dir, "dim_payment_method")),
        ],
        max_workers=5,
    )


def read_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """The star schema as written by :func:`write_star`."""

    def t(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(warehouse_dir, name))

    return Star(
        fact=t("fact_sales").select(*FACT_COLUMNS, "sale_month"),
        customers=t("dim_customers"),
        products=t("dim_products"),
        dates=t("dim_date"),
        payment_methods=t("dim_payment_method"),
    )


@dataclass(frozen=True)
class PipelineResult:
    load_report: DataFrame
    quality_report: DataFrame
    production_counts: DataFrame
    star: Star


def build_star_schema(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime | None = None,
    stop_on_violation: bool = False,
) -> PipelineResult:
    """Raw feeds to the star schema in one job: stage, check, clean, model.

    Layers go to ``work_dir/{staging,production,warehouse}``. A stage that
    raises stops the run; a feed that failed to stage stops it too, since a
    partial load must never produce a passing check or a star. With
    ``stop_on_violation`` rows that break row rules stop it instead of being quarantined.
    """
    now = now or dt.datetime.combine(as_of, dt.time())
    with rebuild_settings(spark):
        staging = os.path.join(work_dir, "staging")
        load = stage_raw_tables(spark, raw_dir, staging, now)
        failed = load.where(F.col("status") != "success").count()
        if failed:
            raise RuntimeError(f"{failed} feed(s) failed to stage; see {staging}/_load_report")
        feeds = read_staged(spark, staging)
        production_dir = os.path.join(work_dir, "production")
        # In order: a check that fails must leave no production tables behind.
        write_json(quality.data_quality_report(feeds), os.path.join(work_dir, "quality_report"))
        counts = clean_to_production(spark, feeds, production_dir, now, stop_on_violation)
        production = read_production(spark, production_dir)
        warehouse = os.path.join(work_dir, "warehouse")
        write_star(build_star(spark, production, as_of, orders=feeds.transactions), warehouse)
        star = read_star(spark, warehouse)
        require_unique_keys(star.customers, "customer_key")
        require_unique_keys(star.products, "product_key")
        require_unique_keys(star.fact, "sales_key")
    return PipelineResult(load, spark.read.json(os.path.join(work_dir, "quality_report")), counts, star)


AGGREGATE_TABLES: dict[str, Callable[[Star], DataFrame]] = {
    "agg_daily_sales": aggregates.agg_daily_sales,
    "agg_product_performance": aggregates.agg_product_performance,
    "agg_customer_metrics": aggregates.agg_customer_metrics,
}

EXPORT_SCHEMA = "table_name string, row_count bigint, status string"


def write_counted_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as headed CSV and return its rows, counted while they are written."""
    observation = Observation()
    write_csv(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def export_warehouse_csv(spark: SparkSession, star_builder: Callable[[], Star], out_dir: str) -> DataFrame:
    """Export the four dimensions, the fact and the three aggregates as headed CSV folders.

    Each table is counted while it is written. A table that cannot be built or
    written is reported as failed with count 0, and the export goes on with the
    next table.
    """
    results = []
    try:
        star = star_builder()
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_customers": lambda: star.customers,
            "dim_products": lambda: star.products,
            "dim_date": lambda: star.dates,
            "dim_payment_method": lambda: star.payment_methods,
            "fact_sales": lambda: star.fact.select(*FACT_COLUMNS),
        }
        builders.update({name: (lambda f=f: f(star)) for name, f in AGGREGATE_TABLES.items()})
    except Exception:
        builders = {}
    for name in list(STAR_TABLES) + list(AGGREGATE_TABLES):
        try:
            results.append((name, write_counted_csv(builders[name](), os.path.join(out_dir, name)), "success"))
        except Exception:
            results.append((name, 0, "failed"))
    return spark.createDataFrame(results, EXPORT_SCHEMA)


RUN_SCHEMA = "report_name string, source_query string, row_count bigint, status string"


def run_analytics_reports(
    spark: SparkSession, star: Star, out_dir: str, own_reports: dict[str, str] | None = None
) -> DataFrame:
    """Run the ten reports over one star, each to ``out_dir/query_NN`` as headed CSV.

    ``own_reports`` maps names of further reports to their SQL, which reads the
    star's tables as the views ``fact_sales``, ``dim_customers``, ``dim_products``,
    ``dim_date`` and ``dim_payment_method``; each goes to ``out_dir/<name>``. The
    star is built once by the caller and shared. A failing report is recorded and
    the run continues with the next; reasons go to ``out_dir/_run_report`` as JSON.
    """
    runs = [(name, source, lambda f=reports.REPORT_FUNCTIONS[source]: f(star)) for name, source in reports.REPORTS]
    if own_reports:
        tables = (star.customers, star.products, star.dates, star.payment_methods, star.fact)
        for view, df in zip(STAR_TABLES, tables):
            df.createOrReplaceTempView(view)
        runs += [(name, name, lambda text=text: spark.sql(text)) for name, text in own_reports.items()]
    results = []
    for name, source, build in runs:
        try:
            results.append((name, source, write_counted_csv(build(), os.path.join(out_dir, name)), "success", None))
        except Exception as exc:
            results.append((name, source, 0, "failed", reason(exc)))
    report = spark.createDataFrame(results, f"{RUN_SCHEMA}, error string")
    write_json(report, os.path.join(out_dir, "_run_report"))
    return report.drop("error")


SQL_REPORT_ROWS = "report_name string, status string, result array<string>, error_message string"


def run_sql_reports(spark: SparkSession, star: Star, out_dir: str, texts: dict[str, str]) -> DataFrame:
    """Run named SQL texts over one star, and return all their result rows as text.

    The texts read the star's tables as the views ``warehouse_fact_sales``,
    ``warehouse_dim_customers`` and so on. Each report runs once, goes to
    ``out_dir/<number>`` as a table and, as headed CSV, to ``out_dir/<name>``. A failing
    report gives one row with the reason, and the next ones still run.
    """
    tables = dict(zip(STAR_TABLES, (star.customers, star.products, star.dates, star.payment_methods, star.fact)))
    for name, table in tables.items():
        table.createOrReplaceTempView(f"warehouse_{name}")
    found = []
    for number, (name, text) in enumerate(texts.items()):
        try:
            result = spark.sql(text)
            path = os.path.join(out_dir, str(number))
            # numbered columns, since a report may select two of one name
            write_table(result.toDF(*(f"c{i}" for i in range(len(result.columns)))), path)
            rows = spark.read.parquet(path)
            write_csv(rows.toDF(*distinct_names(result.columns)), os.path.join(out_dir, name))
            cells = F.array(*(F.col(c).cast("string") for c in rows.columns))
            outcome = rows.select(F.lit("success").alias("status"), cells.alias("result"), F.lit(None).cast("string").alias("error_message"))
        except Exception as exc:
            outcome = spark.createDataFrame([("failed", None, reason(exc))], "status string, result array<string>, error_message string")
        found.append(outcome.select(F.lit(name).alias("report_name"), "*"))
    for name in tables:
        spark.catalog.dropTempView(f"warehouse_{name}")
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], SQL_REPORT_ROWS))


def distinct_names(names: list[str]) -> list[str]:
    """The names, with a number added to those that stood before in any case."""
    seen: dict[str, int] = {}
    result = []
    for name in names:
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        result.append(name if n == 1 else f"{name}_{n}")
    return result


def csv_roundtrip_load(spark: SparkSession, feeds: Feeds, out_dir: str) -> DataFrame:
    """Write each feed as headed CSV, read it back with its schema and compare as multisets."""
    results = []
    for name, df in feeds.by_name().items():
        target = os.path.join(out_dir, name)
        write_csv(df, target)
        back = read_csv(spark, target, df.schema)
        written = df.count()
        read = back.count()
        # Multiset equality: neither side has a row (with multiplicity) the other lacks.
        equal = written == read and df.exceptAll(back).limit(1).count() == 0 and back.exceptAll(df).limit(1).count() == 0
        results.append((name, written, read, equal))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_read bigint, rows_equal boolean")


REFRESH_SCHEMA = "step_no int, step string, status string, result_count bigint, error string"


def daily_refresh_run(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    as_of: dt.datetime,
    max_age_hours: float = 25,
    pass_threshold: float = 95,
) -> DataFrame:
    """Nightly run: check freshness and the quality gate; rebuild only when the gate passes.

    Returns step_no, step, status and result_count of four steps. Stale feeds give a 'warning'
    and never stop the run, since the catalogue isn't reloaded nightly. Where the gate or the
    build fails, the later steps are 'skipped'. Every run builds in a folder of its own under
    ``root`` and becomes the last good one (:func:`last_good_refresh`) at its end only, so a
    failed run leaves the star and the reports as they were. The log goes to the run's
    ``run_report`` as JSON, with the alert level and the errors.
    """
    run_dir = os.path.join(root, "runs", uuid.uuid4().hex)
    log: list[tuple[int, str, str, int | None, str | None]] = []

    def step(name: str, status: str, count: int | None, error: str | None = None) -> None:
        log.append((len(log) + 1, name, status, count, error))

    feeds = read_feeds(spark, raw_dir)
    stale = [r["table_name"] for r in quality.table_freshness(feeds, as_of, max_age_hours).collect() if r["is_stale"]]
    step("freshness", "warning" if stale else "success", len(stale), ",".join(stale) or None)

    # Stored once, so that the gate and the issues don't check the feeds twice.
    checks = os.path.join(run_dir, "quality_checks")
    write_table(quality.all_counts(feeds), checks)
    counts = spark.read.parquet(checks)
    gate = quality.quality_gate_status(feeds, pass_threshold, counts=counts).first()
    issues = quality.data_quality_report(feeds, counts).agg(F.sum("issues")).first()[0]
    passed = gate["gate"] == "PASS"
    step("quality_gate", "success" if passed else "failed", int(issues or 0))

    star = None
    if passed:
        try:
            star = build_star_schema(spark, raw_dir, run_dir, as_of=as_of.date()).star
            step("star_schema", "success", star.fact.count())
        except Exception as exc:
            star = None
            step("star_schema", "failed", 0, reason(exc))
    else:
        step("star_schema", "skipped", None)

    if star is None:
        step("reports", "skipped", None)
    else:
        runs = run_analytics_reports(spark, star, os.path.join(run_dir, "reports")).collect()
        failed = [r["report_name"] for r in runs if r["status"] != "success"]
        step("reports", "failed" if failed else "success", len(runs) - len(failed), ",".join(failed) or None)

    report = spark.createDataFrame(log, REFRESH_SCHEMA)
    write_json(report.withColumn("alert", F.lit(gate["alert"])), os.path.join(run_dir, "run_report"))
    if all(status in ("success", "warning") for _, _, status, _, _ in log):
        good = spark.createDataFrame([(as_of, run_dir)], "as_of timestamp_ntz, run_dir string")
        good.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").json(os.path.join(root, "good_runs"))
    return report.drop("error")


def last_good_refresh(spark: SparkSession, root: str) -> str | None:
    """The folder of the last run whose steps all succeeded: its ``warehouse`` and ``reports`` are current."""
    path = os.path.join(root, "good_runs")
    if not path_exists(spark, path):
        return None
    runs = spark.read.schema("run_dir string, finished_at timestamp").json(path)
    return runs.agg(F.max_by("run_dir", "finished_at")).first()[0]


STAR_DONE = "_STAR_COMPLETE"


def star_version(spark: SparkSession, raw_dir: str, as_of: dt.date) -> str:
    """Digest of what a star depends on: the feeds' files, the rules and code, and its date.

    No rows are read (see :func:`tillroll.sources.feeds.file_digests`).
    """
    parts = [digest for name in CORE_FEEDS for digest in file_digests(spark, feed_path(raw_dir, name))]
    parts += [cleanse.row_rule_sql(name) for name in CORE_FEEDS]
    code = (schemas, dates, keys, money, text, cleanse, star_tables, inspect.getmodule(star_version))
    parts += [inspect.getsource(module) for module in code]
    return hashlib.sha256("\n".join([str(as_of), *parts]).encode()).hexdigest()[:32]


def stored_star(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Star:
    """The star of ``raw_dir``, built once per :func:`star_version` and read back afterwards.

    Builds go to ``<shared folder>/tillroll/stars/<version>/<build id>`` and are
    marked complete last; a reader takes any complete build of the version, so
    concurrent builders never see each other's partial output.
    """
    root = os.path.join(shared_dir(spark), "tillroll", "stars", star_version(spark, raw_dir, as_of))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    complete = hadoop.Path(os.path.join(root, "*", STAR_DONE))
    fs = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(complete)
    if found:
        return read_star(spark, os.path.join(found[0].getPath().getParent().toString(), "warehouse"))
    build = os.path.join(root, uuid.uuid4().hex)
    star = build_star_schema(spark, raw_dir, build, as_of).star
    fs.create(hadoop.Path(os.path.join(build, STAR_DONE)), True).close()
    return star
