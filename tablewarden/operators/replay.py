"""Apply an ordered feed of single-row statements to a table without sequential processing.

An insert applies only if its key is absent, and an update or delete only if it is present. So a
key's last delete supersedes all earlier statements, the first insert after it recreates the row,
and each column takes its last assignment after that insert. All three are aggregates that Spark
partially computes before the shuffle, so even a key with a third of the feed causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.statements import SEQ, assigns, is_op
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.relational import lookup, union_all, with_match_flag
from tablewarden.plans.ordered import RunningAggregate, with_preceding_aggregates
from tablewarden.plans.skew import fits_broadcast, prefilter_by_keys


@dataclass(frozen=True)
class StatementEffects:
    """Conditions identifying the statements that set each column, create a row or remove a row."""

    sets: Mapping[str, Column] = field(default_factory=dict)
    creates: Column | None = None
    removes: Column | None = None

    @classmethod
    def standard(cls, columns: Iterable[str]) -> StatementEffects:
        """Return standard insert, update and delete effects, with updates limited to ``columns``."""
        return cls(
            {name: assigns(name) for name in columns}, is_op("insert"), is_op("delete")
        )

    @classmethod
    def without_inserts(cls, columns: Iterable[str]) -> StatementEffects:
        """Return the same effects as ``standard``, but ignore inserts."""
        return cls({name: assigns(name) for name in columns}, removes=is_op("delete"))


@dataclass(frozen=True)
class NetChanges:
    """The net effect of a feed, with one row per key in the feed."""

    rows: DataFrame
    key: str

    def apply(self, table: DataFrame) -> WriteResult:
        """Apply the changes to a table with unique keys, or to a subset of its columns.

        A row counts as updated if its key is in the feed and it exists both before and after.
        """
        target = table.withColumn("_stored", F.lit(True))
        has_inserts = "_created" in self.rows.columns
        is_retained = "_stored IS NOT NULL AND _removed_at IS NULL"
        is_present = (
            f"({is_retained}) OR _created IS NOT NULL" if has_inserts else is_retained
        )
        value_exprs = [
            f"{self._value(name, is_retained)} AS `{name}`" for name in table.columns
        ]
        before = f"IF(_stored, struct({', '.join(f'`{name}`' for name in table.columns)}), NULL)"
        after = f"IF({is_present}, struct({', '.join(value_exprs)}), NULL)"

        affected = self.rows.join(
            prefilter_by_keys(target, self.rows, [self.key]), self.key, "left"
        )
        if not has_inserts:
            joined = target.join(self.rows, self.key, "left")
        elif fits_broadcast(self.rows) and not fits_broadcast(table):
            # A full outer join would shuffle the large table even for a small set of changes.
            joined = target.join(F.broadcast(self.rows), self.key, "left")
            joined = joined.unionByName(affected.filter("_stored IS NULL"))
        else:
            joined = target.join(self.rows, self.key, "full")
        transitions = affected.selectExpr(f"{before} AS before", f"{after} AS after")
        return WriteResult(
            joined.filter(is_present).selectExpr(value_exprs), transitions
        )

    def _value(self, name: str, is_retained: str) -> str:
        retained = f"`{name}`"
        inserted = f"_created.row.`{name}`"
        last_update = f"`_set_{name}`"
        if f"_set_{name}" in self.rows.columns:
            retained = f"IF({last_update} IS NOT NULL, {last_update}.value, {retained})"
            inserted = (
                f"IF({last_update}.at > _created.at, {last_update}.value, {inserted})"
            )
        if name == self.key or "_created" not in self.rows.columns:
            return retained
        if name not in self.rows.schema["_created"].dataType["row"].dataType.names:
            inserted = "NULL"
        return f"IF({is_retained}, {retained}, {inserted})"


def compute_net_changes(
    statements: DataFrame,
    key: str,
    effects: StatementEffects,
    columns: Sequence[str] = (),
    order: Sequence[str] = (SEQ,),
) -> NetChanges:
    """Reduce a feed to its net changes per key. Duplicate rows and null keys have no effect.

    ``columns`` lists the columns supplied by statements that create a row.
    """
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    keyed = statements.filter(F.isnotnull(key)).withColumn("_at", sort_key)
    is_delete = F.lit(False) if effects.removes is None else effects.removes

    change_exprs = {"_removed_at": F.when(is_delete, F.col("_at"))}
    for name, condition in effects.sets.items():
        change_exprs[f"_set_{name}"] = F.when(
            condition, F.expr(f"struct(_at AS at, `{name}` AS value)")
        )
    change_dfs = [
        keyed.select(key, *[expr.alias(name) for name, expr in change_exprs.items()])
    ]
    aggs = [F.max(name).alias(name) for name in change_exprs]

    if effects.creates is not None:
        last_deletes = (
            keyed.filter(is_delete).groupBy(key).agg(F.max("_at").alias("_removed_at"))
        )
        insert_struct = F.struct(
            F.col("_at").alias("at"), F.struct(*columns).alias("row")
        )
        change_dfs.append(
            lookup(keyed.filter(effects.creates), last_deletes, key)
            .filter("_removed_at IS NULL OR _at > _removed_at")
            .select(key, insert_struct.alias("_created"))
        )
        aggs.append(F.expr("min_by(_created, _created.at) AS _created"))
    return NetChanges(union_all(change_dfs).groupBy(key).agg(*aggs), key)


def replay(
    table: DataFrame,
    statements: DataFrame,
    key: str,
    effects: StatementEffects,
    order: Sequence[str] = (SEQ,),
) -> WriteResult:
    """Apply the statements to a table as if they ran sequentially in ``order``.

    If a column has a wider type in the feed than in the table, the result uses the wider type.
    """
    common_columns = [name for name in table.columns if name in statements.columns]
    return compute_net_changes(statements, key, effects, common_columns, order).apply(
        table
    )


def with_existence_flag(
    statements: DataFrame,
    table: DataFrame,
    key: str,
    effects: StatementEffects,
    within: Sequence[str] = (),
    order: Sequence[str] = (SEQ,),
    since: str | None = None,
) -> DataFrame:
    """Add a ``present`` flag: whether the target row exists when each statement runs in ``order``.

    Statements with different ``within`` values are isolated from each other. The feed must be
    deduplicated. If given, ``since`` names an output column for the ``seq`` of the latest
    preceding statement that created or removed the row.
    """
    affects_existence = F.isnotnull(key) & (effects.creates | effects.removes)
    row_state = F.when(
        affects_existence, F.struct(*order, effects.creates.alias("present"))
    )
    with_prior = with_preceding_aggregates(
        statements, [*within, key], order, _last=RunningAggregate(F.max, row_state)
    )
    flagged = with_match_flag(
        with_prior, table, key, "_stored", unique=True, like=statements
    )
    is_present = F.coalesce("_last.present", "_stored")
    new_columns = {
        "present": is_present,
        **({since: F.col("_last")[SEQ]} if since else {}),
    }
    return flagged.withColumns(new_columns).drop("_last", "_stored")
