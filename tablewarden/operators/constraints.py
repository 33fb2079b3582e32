"""Constraint checks. The ``find_*`` functions return violations; ``enforce`` raises on them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.functions.conditions import first_match
from tablewarden.functions.text import folded
from tablewarden.operators.relational import Keys, as_list, lookup, anti_join, union_all
from tablewarden.operators.spec import Field, ForeignKey, TableSpec
from tablewarden.plans.skew import pieces_per_key

RULE = "rule"

# Spark sizes tasks by compressed bytes, but IDs take many times that space during aggregation.
IDS_PER_TASK = 500_000


def violation_conditions(field: Field) -> dict[str, Column]:
    """Return the violation condition for each of a column's rules, keyed by rule name.

    A null can only violate the null rule: the other conditions evaluate to null, so it passes.
    """
    value = F.col(field.name)
    conditions = {}
    if field.required:
        conditions["null"] = value.isNull()
    if field.max_length is not None:
        conditions["length"] = F.length(value) > field.max_length
    if field.bounds is not None:
        conditions["range"] = ~value.between(*field.bounds)
    conditions.update({name: ~check(value) for name, check in field.checks.items()})
    return {f"{field.name}_{name}": condition for name, condition in conditions.items()}


def _all_violation_conditions(
    spec: TableSpec, is_written: Callable[[str], Column] | None
) -> dict[str, Column]:
    return {
        name: condition if is_written is None else is_written(field.name) & condition
        for field in spec.fields
        for name, condition in violation_conditions(field).items()
    }


def first_violated_rule(
    spec: TableSpec, is_written: Callable[[str], Column] | None = None
) -> Column:
    """Return the name of the first column rule that a row violates, or null if it is valid.

    ``is_written`` maps a column name to the condition under which a row writes that column.
    """
    return first_match(_all_violation_conditions(spec, is_written))


def find_rule_violations(
    rows: DataFrame,
    spec: TableSpec,
    keep_columns: Sequence[str],
    is_written: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Return ``keep_columns`` and ``rule`` for each row and violated rule, in one scan."""
    rule_names = [
        F.when(condition, name)
        for name, condition in _all_violation_conditions(spec, is_written).items()
    ]
    violated_rule = F.explode(F.array(*rule_names).cast("array<string>"))
    return rows.select(*keep_columns, violated_rule.alias(RULE)).filter(
        F.isnotnull(RULE)
    )


def find_duplicate_keys(rows: DataFrame, key: Keys) -> DataFrame:
    """Return duplicate key values with their ``row_count``. Nulls are treated as equal."""
    return (
        rows.groupBy(as_list(key))
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def unique_rule_name(key: Keys) -> str:
    """Return the rule name for a key's unique constraint."""
    return "_".join([*as_list(key), "unique"])


def find_collation_conflicts(rows: DataFrame, column: str, row_id: str) -> DataFrame:
    """Return rows whose values are duplicates when case and trailing spaces are ignored.

    Adds ``folded``, ``group_size`` and ``first_id``, the lowest ``row_id`` of the group.
    """
    normalised = rows.select(row_id, column, folded(F.col(column)).alias("folded"))
    groups = normalised.groupBy("folded").agg(
        F.count("*").alias("group_size"), F.min(row_id).alias("first_id")
    )
    return lookup(normalised, groups.filter("group_size > 1"), "folded", "inner")


def find_orphans(children: DataFrame, parents: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return child rows with no matching parent. Null foreign keys are allowed."""
    non_null_children = children.filter(F.isnotnull(fk.column))
    return anti_join(non_null_children, fk.parent_keys(parents), fk.column, unique=True)


def audit_relationships(
    tables: Mapping[str, DataFrame], links: Iterable[ForeignKey]
) -> DataFrame:
    """Report orphan IDs for every foreign key, and childless parents for the mandatory ones.

    A single count of children and parents per foreign key and ID finds both. The partition count
    scales with the number of IDs, so memory per task doesn't grow with the tables. The few hot
    keys skip the repartition and are aggregated map-side instead.
    """
    links, keys = list(links), ["link", "id"]

    def select_ids(index: int, fk: ForeignKey) -> DataFrame:
        child_ids = (
            tables[fk.child]
            .selectExpr(f"`{fk.column}` AS id", "false AS stored")
            .dropna()
        )
        parent_ids = tables[fk.parent].selectExpr(
            f"`{fk.parent_column}` AS id", "true AS stored"
        )
        return union_all([child_ids, parent_ids]).withColumn("link", F.lit(index))

    def get_fk_attribute(attribute: str) -> Column:
        return F.lit([getattr(fk, attribute) for fk in links])[F.col("link")]

    ids = union_all(select_ids(*indexed_fk) for indexed_fk in enumerate(links))
    min_partitions = math.ceil(ids.count() / IDS_PER_TASK)
    num_partitions = max(
        min_partitions, ids.sparkSession.sparkContext.defaultParallelism
    )
    split_count_sql = pieces_per_key(ids, keys) if min_partitions > 1 else None
    is_hot = F.expr(f"{split_count_sql or 1} > 1")
    count_exprs = F.count_if("stored").alias("parents"), F.count_if(
        ~F.col("stored")
    ).alias("children")
    subsets = ids.filter(~is_hot).repartition(num_partitions, *keys), ids.filter(is_hot)
    counts = union_all(subset.groupBy(keys).agg(*count_exprs) for subset in subsets)
    violations = counts.filter(
        F.expr("parents = 0") | (F.expr("children = 0") & get_fk_attribute("mandatory"))
    )
    rules_sql = (
        "IF(parents = 0, array('orphan'), array_repeat('childless', int(parents)))"
    )
    return violations.select(
        get_fk_attribute("child").alias("child_table"),
        get_fk_attribute("parent").alias("parent_table"),
        F.explode(F.expr(rules_sql)).alias(RULE),
        "id",
        F.expr("greatest(children, 1L) AS row_count"),
    )


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for every column, in one scan."""
    null_count_exprs = [
        f"count_if(`{name}` IS NULL) AS `{name}`" for name in rows.columns
    ]
    counts = rows.selectExpr("count(*) AS _rows", *null_count_exprs)
    unpivoted = counts.unpivot("_rows", rows.columns, "column_name", "null_count")
    return unpivoted.selectExpr("column_name", "_rows AS row_count", "null_count")


def enforce(violations: DataFrame, reason: str, message: str) -> None:
    """Raise ``StatementRejectedError`` if there are any violations."""
    if not violations.isEmpty():
        raise StatementRejectedError(reason, message, violations)


def find_table_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``rule`` and the JSON ``key`` for every column rule or unique key violation."""
    row_key = F.to_json(F.struct(*(spec.keys[0] if spec.keys else spec.names)))
    violation_dfs = [
        find_rule_violations(rows.withColumn("_key", row_key), spec, ["_key"])
    ]
    for key in spec.keys:
        output_columns = F.to_json(F.struct(*key)).alias("_key"), F.lit(
            unique_rule_name(key)
        ).alias(RULE)
        violation_dfs.append(find_duplicate_keys(rows, key).select(*output_columns))
    return union_all(violation_dfs).selectExpr(RULE, "_key AS key")


def validate_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``rows`` conformed to ``spec``, or raise if they violate any of its constraints."""
    enforce(
        find_table_violations(rows, spec),
        "constraint",
        f"Rows break the rules of {spec.name}.",
    )
    return spec.conform(rows)


def add_foreign_key(
    children: DataFrame, parents: DataFrame, fk: ForeignKey
) -> ForeignKey:
    """Validate ``fk`` against the existing rows and return it, or raise if there are orphans."""
    message = f"Rows of {fk.child} point to no row of {fk.parent}."
    enforce(find_orphans(children, parents, fk), "missing_parent", message)
    return fk
