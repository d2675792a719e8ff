"""Data-quality checks as report DataFrames, and the gate that acts on them.

Every check returns a small report - one row per rule or per checked column -
computed with a single aggregation over its input, so all row rules of one
check share one scan and one partial aggregate per task. Only ``enforce_gate``
raises; the reports themselves never fail a job.

Orphan counts are pre-aggregated before the key lookup: orders are first
counted per key, which collapses a hot key (such as a shared walk-in account
holding a tenth of all orders) map-side, and only the per-key counts are
anti-joined against the dimension keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


class QualityGateError(ValueError):
    """Raised when a gated check fails; ``check`` names the first failure."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"quality gate failed at {check}: {violations} violations")
        self.check = check
        self.violations = violations


def _negative(c: str) -> Column:
    return F.count_if(F.col(c) < 0).cast("long")


def _nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull()).cast("long")


def _unpivot(one_row: DataFrame, names: Sequence[str], value_cols: Sequence[str], name_col: str) -> DataFrame:
    """Turn one wide row of per-name values into one row per name.

    ``value_cols`` are suffixes: the wide row holds ``<name>__<suffix>``.
    """
    rows = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{v}").alias(v) for v in value_cols])
        for n in names
    ]
    return one_row.select(F.inline(F.array(*rows)))


def non_negative_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: negatives, nulls, and the lenient and strict verdicts."""
    aggs = []
    for c in cols:
        aggs += [_negative(c).alias(f"{c}__negatives"), _nulls(c).alias(f"{c}__nulls")]
    out = _unpivot(df.agg(*aggs), cols, ["negatives", "nulls"], "column_name")
    return out.withColumns(
        {
            "passed_lenient": F.col("negatives") == 0,
            "passed_strict": (F.col("negatives") + F.col("nulls")) == 0,
        }
    )


def not_null_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: number of nulls and whether there are none."""
    out = _unpivot(df.agg(*[_nulls(c).alias(f"{c}__nulls") for c in cols]), cols, ["nulls"], "column_name")
    return out.withColumn("passed", F.col("nulls") == 0)


def required_columns_report(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per required column: whether ``df`` has a column of exactly that name."""
    have = set(df.schema.fieldNames())
    schema = StructType([StructField("column_name", StringType(), False), StructField("present", BooleanType(), False)])
    return spark.createDataFrame([(c, c in have) for c in cols], schema)


def primary_key_violations(df: DataFrame, key: str, record_id: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Key values held by more than one stored row, with row and record counts.

    A null key groups as one value. Records are dealt out before they are
    counted: nearly all are unique, so a task that counted those of its own
    files first would only hold a row for each. The counts per record then
    combine per key on both sides of the second shuffle.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.select(key, *record_id).repartition(tasks, key, *record_id).groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct(*[F.col(c) for c in record_id]).cast("long").alias("distinct_records"),
    )
    return counted.filter((F.col("row_count") > 1) | F.col(key).isNull())


# The gate's checks, in the order they are evaluated and reported.
GATE_CHECKS = (
    ("negative_quantity", lambda: F.count_if(F.col("quantity") < 0)),
    ("negative_amount", lambda: F.count_if(F.col("sales_amount") < 0)),
    ("missing_customer", lambda: F.count_if(F.col("customer_id").isNull())),
    ("missing_product", lambda: F.count_if(F.col("product_id").isNull())),
)


def gate_report(facts: DataFrame) -> DataFrame:
    """One row per gate check in gate order, all from one aggregation."""
    names = [n for n, _ in GATE_CHECKS]
    wide = facts.agg(*[rule().cast("long").alias(f"{n}__violations") for n, rule in GATE_CHECKS])
    rows = [
        F.struct(F.lit(i + 1).alias("check_order"), F.lit(n).alias("check"), F.col(f"{n}__violations").alias("violations"))
        for i, n in enumerate(names)
    ]
    out = wide.select(
        F.inline(F.array(*rows)),
        (F.greatest(*[F.col(f"{n}__violations") for n in names]) > 0).alias("blocked"),
    )
    return out.select("check_order", "check", "violations", (F.col("violations") == 0).alias("passed"), "blocked")


def first_failure(report: DataFrame) -> tuple[str, int] | None:
    """The first failed check of a gate report, collected from its few rows."""
    failed = report.filter(~F.col("passed")).orderBy("check_order").limit(1).collect()
    return (failed[0]["check"], failed[0]["violations"]) if failed else None


def enforce_gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming the first failed check, if any."""
    failure = first_failure(report)
    if failure:
        raise QualityGateError(*failure)


def key_counts(facts: DataFrame, key: str) -> DataFrame:
    """Orders per key value (null included), combined map-side."""
    return facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def orphan_count(facts: DataFrame, dim_keys: DataFrame, key: str, name: str) -> DataFrame:
    """One row: orders whose key is null or absent from ``dim_keys``.

    ``dim_keys`` is any frame with a ``key`` column (duplicates allowed). The
    facts are reduced to one row per key before the anti-join.
    """
    keys = dim_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    missing = key_counts(facts, key).join(keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(name))


def violation_counts(facts: DataFrame, dims: dict[str, tuple[str, DataFrame]], rules: dict[str, Column]) -> DataFrame:
    """Rows that break each rule and orphans of each dimension, from one pass over ``facts``: ``check``, ``violations``, ``passed``.

    ``dims`` maps the name of an orphan check to its key column and any table that holds the known keys. The facts are counted per key of
    every dimension in one aggregation, which combines map-side, and the counts meet all known keys in one join.
    """
    keys = [key for key, _ in dims.values()]
    # The grouping id has a bit for each key that a row is not grouped by.
    ids = {name: (1 << len(keys)) - 1 - (1 << len(keys) - 1 - i) for i, name in enumerate(dims)}
    sums = [F.count_if(rule).alias(name) for name, rule in rules.items()]
    counts = facts.groupingSets([[F.col(k)] for k in keys], *[F.col(k) for k in keys]).agg(
        F.grouping_id(*keys).cast("long").alias("_dim"), F.count("*").alias("_rows"), *sums)
    counts = counts.withColumn("_key", F.coalesce(*keys))
    known = None
    for name, (key, table) in dims.items():
        part = table.select(F.lit(ids[name]).cast("long").alias("_dim"), F.col(key).alias("_key"))
        known = part if known is None else known.union(part)
    known = known.filter("_key IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    joined = counts.join(known, ["_dim", "_key"], "left")
    first = F.col("_dim") == min(ids.values())  # every fact is in the groups of each dimension once
    totals = {name: F.sum(F.when(first, F.col(name))) for name in rules}
    totals |= {name: F.sum(F.when((F.col("_dim") == i) & F.col("_known").isNull(), F.col("_rows"))) for name, i in ids.items()}
    wide = joined.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(f"{name}__violations") for name, total in totals.items()])
    return _unpivot(wide, list(totals), ["violations"], "check").withColumn("passed", F.col("violations") == 0)
