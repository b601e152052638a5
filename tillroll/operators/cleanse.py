"""Cleansing staged feeds into constrained production tables.

A staged row goes through four stages, and a rejected row keeps the reason of
the first stage it fails:

1. collapse: rows equal in every business column (delivery columns aside) are one row;
2. row rules: required columns, checks on values (a null passes a check) and
   maximum text lengths in characters (``row_rule``);
3. keys: a primary key, or a customer email, held by several surviving rows
   rejects all of them (``duplicate_key``);
4. references: orders need an accepted customer, lines an accepted order and
   an accepted product (``orphan``).

Everything is declarative: duplicate keys are found by an aggregation whose
result is joined back (adaptive execution broadcasts it when it is small), and
references are equi-joins on unique parent ids, so no stage collects data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import DELIVERY_COLUMNS, FEED_SCHEMAS, PRIMARY_KEYS, business_columns
from tillroll.sources.feeds import Feeds

ROW_RULE = "row_rule"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"

ID_MAX = 20
TEXT_MAX = 100


@dataclass(frozen=True)
class TableRules:
    """Production rules of one table."""

    required: tuple[str, ...]
    checks: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)


def _positive(c: Column) -> Column:
    return c > 0


def _non_negative(c: Column) -> Column:
    return c >= 0


def _percentage(c: Column) -> Column:
    return (c >= 0) & (c <= 100)


# SQL text of each check, for predicates emitted as one expression.
CHECK_SQL: dict[Callable[[Column], Column], Callable[[str], str]] = {
    _positive: lambda c: f"{c} > 0",
    _non_negative: lambda c: f"{c} >= 0",
    _percentage: lambda c: f"({c} >= 0 AND {c} <= 100)",
}

# Production constraints per staged table: NOT NULL columns, CHECK predicates
# (which a null passes) and VARCHAR lengths in characters.
ROW_RULES: dict[str, TableRules] = {
    "shop_customers": TableRules(
        required=("customer_id", "first_name", "last_name", "email", "registration_date"),
        lengths={
            "customer_id": ID_MAX, "first_name": TEXT_MAX, "last_name": TEXT_MAX,
            "email": 255, "phone": ID_MAX, "city": TEXT_MAX, "state": TEXT_MAX,
            "country": TEXT_MAX, "age_group": ID_MAX,
        },
    ),
    "shop_products": TableRules(
        required=("product_id", "product_name", "category", "price", "cost"),
        checks={"price": _positive, "cost": _positive, "stock_quantity": _non_negative},
        lengths={
            "product_id": ID_MAX, "product_name": 255, "category": TEXT_MAX,
            "sub_category": TEXT_MAX, "brand": TEXT_MAX, "supplier_id": ID_MAX,
        },
    ),
    "shop_transactions": TableRules(
        required=("transaction_id", "customer_id", "transaction_date", "payment_method", "total_amount"),
        checks={"total_amount": _non_negative},
        lengths={
            "transaction_id": ID_MAX, "customer_id": ID_MAX, "transaction_time": TEXT_MAX,
            "payment_method": TEXT_MAX, "shipping_address": 500,
        },
    ),
    "shop_transaction_items": TableRules(
        required=("item_id", "transaction_id", "product_id", "quantity", "unit_price", "line_total"),
        checks={
            "quantity": _positive, "unit_price": _positive, "line_total": _positive,
            "discount_percentage": _percentage,
        },
        lengths={"item_id": ID_MAX, "transaction_id": ID_MAX, "product_id": ID_MAX},
    ),
}

# Keys that must be unique among surviving rows, per table.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_customers": ("customer_id", "email"),
    "shop_products": ("product_id",),
    "shop_transactions": ("transaction_id",),
    "shop_transaction_items": ("item_id",),
}

# References checked in stage 4: child table -> [(column, parent table, parent key)].
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "shop_transactions": (("customer_id", "shop_customers", "customer_id"),),
    "shop_transaction_items": (
        ("transaction_id", "shop_transactions", "transaction_id"),
        ("product_id", "shop_products", "product_id"),
    ),
}


def collapse(df: DataFrame) -> DataFrame:
    """Rows equal in every column except the delivery columns, as one row (nulls equal)."""
    keep = [c for c in df.columns if c not in DELIVERY_COLUMNS]
    return df.select(*keep).distinct()


def rule_violations(table: str, df_columns: list[str] | None = None) -> Column:
    """Array of the production rules a row breaks, empty when it breaks none.

    Names are ``not_null:<col>``, ``check:<col>`` and ``length:<col>``, ordered by
    the column's position in the table and then not_null, check, length.
    """
    rules = ROW_RULES[table]
    columns = df_columns or [f.name for f in FEED_SCHEMAS[table].fields]
    flags: list[Column] = []
    for name in columns:
        c = F.col(name)
        if name in rules.required:
            flags.append(F.when(c.isNull(), F.lit(f"not_null:{name}")))
        if name in rules.checks:
            flags.append(F.when(~F.coalesce(rules.checks[name](c), F.lit(True)), F.lit(f"check:{name}")))
        if name in rules.lengths:
            flags.append(F.when(F.length(c) > rules.lengths[name], F.lit(f"length:{name}")))
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def row_rule_sql(table: str, rename: dict[str, str] | None = None) -> str:
    """The production rules of a table as one SQL predicate."""
    rules = ROW_RULES[table]
    name = (rename or {}).get
    conds = [f"{name(c, c)} IS NOT NULL" for c in rules.required]
    conds += [f"coalesce({CHECK_SQL[check](name(c, c))}, true)" for c, check in rules.checks.items()]
    conds += [f"coalesce(length({name(c, c)}) <= {n}, true)" for c, n in rules.lengths.items()]
    return " AND ".join(conds)


def passes_row_rules(table: str, rename: dict[str, str] | None = None) -> Column:
    """True when a row breaks no production rule (same rules as :func:`rule_violations`).

    ``rename`` maps a table column to the column holding it in the input.
    Emitted as one SQL predicate so that Parquet scans receive the not-null
    parts as pushed filters.
    """
    return F.expr(row_rule_sql(table, rename))


# ---------------------------------------------------------------------------
# Simple cleaning filters (the first-load cleaning of each feed)
# ---------------------------------------------------------------------------


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with an id and an email, collapsed over the business columns."""
    return collapse(
        customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    ).select(*business_columns("shop_customers"))


def clean_products(products: DataFrame) -> DataFrame:
    """Products with an id and a positive price (cost unchecked), collapsed."""
    return collapse(
        products.where(F.col("product_id").isNotNull() & (F.col("price") > 0))
    ).select(*business_columns("shop_products"))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Order headers with an id and a customer id, collapsed; a re-delivered header collapses."""
    return collapse(
        transactions.where(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
    ).select(*business_columns("shop_transactions"))


def clean_transaction_items(items: DataFrame) -> DataFrame:
    """Order lines with an id and a positive quantity, collapsed."""
    return collapse(
        items.where(F.col("item_id").isNotNull() & (F.col("quantity") > 0))
    ).select(*business_columns("shop_transaction_items"))


# ---------------------------------------------------------------------------
# Constrained production tables
# ---------------------------------------------------------------------------


class Production:
    """Production view of the four feeds.

    ``keyed[name]`` holds the rows that pass the row and key rules (stages 1-3)
    and ``accepted(name)`` the production table (all four stages).
    ``labelled[name]`` holds every collapsed staged row with its rejection
    ``reason`` (null when accepted); it feeds the outcome counts and the
    quarantine, and is only planned when asked for.
    """

    def __init__(
        self,
        keyed: dict[str, DataFrame],
        labelled: dict[str, DataFrame] | Callable[[], dict[str, DataFrame]] | None = None,
        references_checked: bool = False,
    ):
        self.keyed = keyed
        self._labelled = labelled
        self.references_checked = references_checked

    @property
    def labelled(self) -> dict[str, DataFrame]:
        if callable(self._labelled):
            self._labelled = self._labelled()
        if self._labelled is None:
            raise ValueError("this production view carries no rejected rows")
        return self._labelled

    def accepted(self, name: str) -> DataFrame:
        rows = self.keyed[name]
        if self.references_checked:
            return rows
        columns = rows.columns
        for column, parent, parent_key in REFERENCES.get(name, ()):
            parents = self.accepted(parent).select(F.col(parent_key).alias(column))
            rows = rows.join(parents, column, "left_semi")
        return rows.select(*columns)

    def rejected(self, name: str) -> DataFrame:
        return self.labelled[name].where(F.col("reason").isNotNull())

    @property
    def customers(self) -> DataFrame:
        return self.accepted("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.accepted("shop_products")

    @property
    def transactions(self) -> DataFrame:
        return self.accepted("shop_transactions")

    @property
    def items(self) -> DataFrame:
        return self.accepted("shop_transaction_items")


@dataclass(frozen=True)
class KeyCheck:
    """Stages 1-3 of one table, from one aggregation per unique key.

    ``single`` holds the rows passing the row rules whose key (and, for
    customers, email) holds exactly one distinct row; ``duplicated`` holds the
    distinct surviving rows whose key or email is held by several distinct
    rows; ``failures`` the distinct rows breaking a row rule.
    """

    single: DataFrame
    duplicated: DataFrame
    failures: DataFrame


def key_check(name: str, staged: DataFrame) -> KeyCheck:
    """Collapse, row rules and key uniqueness of one table.

    Per key, the surviving rows reduce to their smallest and largest row; the
    key is single exactly when the two are equal, i.e. its rows collapse to one,
    and that row is the accepted one. The reductions combine partially before
    the shuffle, so a key repeated in a third of all rows still costs one small
    record per partition. Only the keys that are not single (normally few) are
    joined back to list their rows, and only rejected rows are collapsed with a
    distinct, so accepted rows never go through a full-row shuffle.
    """
    columns = business_columns(name)
    key = PRIMARY_KEYS[name]
    ok = passes_row_rules(name)
    survivors = staged.where(ok).select(*columns)
    others = [c for c in columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    per_key = survivors.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    single = per_key.where(same).select(key, *[F.col(f"_lo.{c}").alias(c) for c in others])
    duplicated = survivors.join(per_key.where(~same).select(key), key, "left_semi")
    for extra in UNIQUE_KEYS[name][1:]:
        shared = _shared_values(survivors, extra, key)
        single = single.join(shared, extra, "left_anti")
        duplicated = duplicated.unionByName(survivors.join(shared, extra, "left_semi").select(*duplicated.columns))
    return KeyCheck(
        single=single.select(*columns),
        duplicated=duplicated.select(*columns).distinct(),
        failures=staged.where(~ok).select(*columns).distinct(),
    )


def _shared_values(survivors: DataFrame, column: str, key: str) -> DataFrame:
    """Values of ``column`` held by rows of several keys; rows that share a key too are found by the key."""
    ends = survivors.groupBy(column).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    return ends.where("_lo <> _hi").select(column)


def keyed_rows(name: str, staged: DataFrame) -> DataFrame:
    """One row per key among the rows passing the row rules, with ``reason`` duplicate_key or null.

    The row of a duplicate key is one of its rows; :func:`rejected_before_references` lists all of them.
    """
    columns = business_columns(name)
    key = PRIMARY_KEYS[name]
    others = [c for c in columns if c != key]
    survivors = staged.where(passes_row_rules(name)).select(*columns)
    row = F.struct(*others)
    per_key = survivors.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    several = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    keyed = per_key.select(key, *[F.col(f"_lo.{c}").alias(c) for c in others], several.alias("_several"))
    for extra in UNIQUE_KEYS[name][1:]:
        shared = _shared_values(survivors, extra, key).withColumn("_shared", F.lit(True))
        keyed = keyed.join(shared, extra, "left").withColumn("_several", F.col("_several") | F.col("_shared").isNotNull())
    return keyed.select(*columns, F.when(F.col("_several"), DUPLICATE_KEY).alias("reason"))


def rejected_before_references(name: str, staged: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Distinct rows that break a row rule or hold one of ``duplicate_keys``, with their ``reason``.

    Best given stored keys: while these are few, Spark broadcasts them and only rejected rows move.
    """
    columns = business_columns(name)
    key = PRIMARY_KEYS[name]
    found = duplicate_keys.select(F.col(key).alias("_duplicate"))
    rows = staged.select(*columns, passes_row_rules(name).alias("_ok")).join(found, F.col(key) == F.col("_duplicate"), "left")
    reason = F.when(~F.col("_ok"), ROW_RULE).otherwise(DUPLICATE_KEY)
    return rows.where("NOT _ok OR _duplicate IS NOT NULL").select(*columns, reason.alias("reason")).distinct()


def single_version_rows(name: str, staged: DataFrame) -> DataFrame:
    """Rows passing the row rules whose key (and, for customers, email) holds one distinct row."""
    return key_check(name, staged).single


def _stage_to_key_check(name: str, staged: DataFrame) -> DataFrame:
    """Stages 1-3 of one table: collapsed rows with ``reason`` row_rule / duplicate_key / null."""
    checked = key_check(name, staged)
    return (
        checked.single.withColumn("reason", F.lit(None).cast("string"))
        .unionByName(checked.duplicated.withColumn("reason", F.lit(DUPLICATE_KEY)))
        .unionByName(checked.failures.withColumn("reason", F.lit(ROW_RULE)))
    )


def flag_orphans(child: DataFrame, refs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Set reason ``orphan`` on not-yet-rejected rows whose reference has no accepted parent.

    Each parent is a DataFrame of unique accepted ids; the join is an equi-join on
    a unique key, so it never multiplies rows. Further columns of a parent are added to its rows.
    """
    out = child
    found: list[Column] = []
    for i, (column, parent_ids) in enumerate(refs):
        tag = f"_found_{i}"
        parent = parent_ids.withColumnRenamed(parent_ids.columns[0], f"_pk_{i}").withColumn(tag, F.lit(True))
        out = out.join(parent, out[column] == parent[f"_pk_{i}"], "left").drop(f"_pk_{i}")
        found.append(F.coalesce(F.col(tag), F.lit(False)))
    all_found = reduce(lambda a, b: a & b, found)
    out = out.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & ~all_found, F.lit(ORPHAN)).otherwise(F.col("reason")),
    )
    return out.drop(*[f"_found_{i}" for i in range(len(refs))])


def unknown_references(child: DataFrame, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null values of ``column`` that no parent has as its key.

    Only ids move. Store the result before joining it with ``child``: while the unknown ids are
    few, Spark broadcasts them, and the rows of ``child`` stay where they are.
    """
    known = parents.select(F.col(parent_key).alias(column))
    return child.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")


def labelled_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """Every collapsed staged row of the four feeds with its rejection reason."""
    labelled: dict[str, DataFrame] = {}
    for name, staged in feeds.by_name().items():
        rows = _stage_to_key_check(name, staged)
        parents = [
            (column, labelled[parent].where(F.col("reason").isNull()).select(parent_key))
            for column, parent, parent_key in REFERENCES.get(name, ())
        ]
        labelled[name] = flag_orphans(rows, parents) if parents else rows
    return labelled


def build_production(feeds: Feeds) -> Production:
    """Production view of the feeds: accepted rows now, labelled rows when asked for."""
    return Production(
        keyed={name: single_version_rows(name, df) for name, df in feeds.by_name().items()},
        labelled=lambda: labelled_rows(feeds),
    )


def production_counts(production: Production) -> DataFrame:
    """Rows per table_name, outcome ('accepted' / 'rejected') and reason."""
    parts = [
        df.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            F.col("reason"),
            F.col("rows"),
        )
        for name, df in production.labelled.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Quarantine reports over staged rows
# ---------------------------------------------------------------------------


def row_rule_quarantine(feeds: Feeds) -> DataFrame:
    """Every staged row (repeats each time) breaking a row rule, with all rules it breaks."""
    parts = []
    for name, df in feeds.by_name().items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(PRIMARY_KEYS[name]).alias("record_id"),
                rule_violations(name, df.columns).alias("reasons"),
            ).where(F.size("reasons") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def require_row_rules(feeds: Feeds) -> None:
    """Raise ``ValueError`` where rows break row rules, with the number of rows per table and rule."""
    broken = row_rule_quarantine(feeds).select("table_name", F.explode("reasons").alias("rule"))
    counts = broken.groupBy("table_name", "rule").count().orderBy("table_name", "rule").collect()
    if counts:
        raise ValueError("rows break row rules: " + ", ".join(f"{table} {rule} ({n})" for table, rule, n in counts))


def unique_key_quarantine(feeds: Feeds) -> DataFrame:
    """Key and customer-email values held by two or more distinct collapsed rows."""
    parts = []
    for name, df in feeds.by_name().items():
        collapsed = collapse(df)
        for key in UNIQUE_KEYS[name]:
            parts.append(
                collapsed.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") > 1)
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(key).alias("key_column"),
                    F.col(key).alias("key_value"),
                    F.col("versions"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_quarantine(feeds: Feeds) -> DataFrame:
    """Distinct staged child rows whose non-null reference matches no staged parent id."""
    staged = feeds.by_name()
    parts = []
    for child, refs in REFERENCES.items():
        child_df = staged[child]
        record_col = PRIMARY_KEYS[child]
        for column, parent, parent_key in refs:
            parent_ids = staged[parent].select(F.col(parent_key).alias(column)).distinct()
            parts.append(
                child_df.where(F.col(column).isNotNull())
                .join(parent_ids, column, "left_anti")
                .select(
                    F.lit(child).alias("table_name"),
                    F.col(record_col).alias("record_id"),
                    F.lit(column).alias("reference_column"),
                    F.col(column).alias("reference_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts).distinct()
