"""Remap parent keys and propagate the changes to all descendant tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.constraints import enforce, find_duplicate_keys
from tablewarden.operators.relational import lookup, union_all
from tablewarden.operators.spec import ForeignKey
from tablewarden.plans.staging import stage


@dataclass(frozen=True)
class RekeyedTable:
    """A table's original rows, screened, with a ``new_<column>`` for each key that may change."""

    marked: DataFrame
    columns: Sequence[str]

    def new(self, column: str) -> Column:
        """Return the value of any column of ``marked`` after rekeying."""
        return F.col(
            f"new_{column}" if f"new_{column}" in self.marked.columns else column
        )

    @property
    def rows(self) -> DataFrame:
        """The accepted rows with their new keys applied."""
        accepted = screening.accepted(self.marked)
        return accepted.select([self.new(name).alias(name) for name in self.columns])

    @property
    def quarantined(self) -> DataFrame:
        """The rejected rows, with their original keys and the rejection reason."""
        return screening.rejected(self.marked).select(
            *self.columns, screening.STATUS, screening.REASON
        )


def rekey_model(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    key_maps: Mapping[str, DataFrame],
    keep_orphans: bool = False,
) -> dict[str, RekeyedTable]:
    """Apply key maps, preserving parent-child relationships without attaching orphans to a parent.

    Each map has two columns: the table's key, under its original name, and the new key. Unmapped
    rows keep their key; a null new key quarantines the row. The statement fails if a row would
    get multiple keys or multiple rows would share a key.

    Children of a quarantined row are also quarantined. So are existing orphans that reference a
    mapped table, since their foreign keys are no longer meaningful. With ``keep_orphans``, an
    orphan is quarantined only if its foreign key value is now assigned to a parent. Returns the
    mapped tables and their descendants, each joined and staged once.
    """
    foreign_keys = [
        fk for fk in foreign_keys if fk.child in tables and fk.parent in tables
    ]
    dependencies = {
        name: [fk.parent for fk in foreign_keys if fk.child == name] for name in tables
    }
    key_columns = {fk.parent: fk.parent_column for fk in foreign_keys}
    key_columns.update({name: key_map.columns[0] for name, key_map in key_maps.items()})
    key_outcomes, rekeyed = {}, {}
    for name in TopologicalSorter(dependencies).static_order():
        affected_fks = [
            fk for fk in foreign_keys if fk.child == name and fk.parent in key_outcomes
        ]
        if not affected_fks and name not in key_maps:
            continue
        df = screening.with_status_columns(tables[name])
        for fk in affected_fks:
            reject_orphans = fk.parent in key_maps and not keep_orphans
            df = _remap_foreign_key(
                df,
                fk.column,
                key_outcomes[fk.parent],
                reject_orphans,
                like=tables[name],
            )
        if name in key_maps:
            df = _with_new_keys(df, name, key_maps[name])
        else:
            df = stage(df)
        rekeyed[name] = RekeyedTable(df, tables[name].columns)
        if name in key_columns:
            key_outcomes[name] = _get_key_outcomes(
                rekeyed[name], key_columns[name], keep_orphans and name in key_maps
            )
    return rekeyed


def _with_new_keys(df: DataFrame, table_name: str, key_map: DataFrame) -> DataFrame:
    key = key_map.columns[0]
    entries = key_map.toDF(key, "_new").distinct().withColumn("_listed", F.lit(True))
    joined = df.join(entries, key, "left")
    joined = screening.reject_where(
        joined, F.expr("_listed AND _new IS NULL"), "no_new_key"
    )
    mapped = stage(
        joined.withColumn(f"new_{key}", F.coalesce("_new", key)).drop("_new", "_listed")
    )
    duplicate_new_keys = find_duplicate_keys(screening.accepted(mapped), f"new_{key}")
    conflicts = find_duplicate_keys(mapped, key).union(duplicate_new_keys)
    enforce(
        conflicts,
        "duplicate",
        f"The map must give each row of {table_name} one key of its own.",
    )
    return mapped


def _get_key_outcomes(
    table: RekeyedTable, key: str, include_reissued: bool
) -> DataFrame:
    """Return each old key with its new key and the reason to reject its children, if any."""
    rejection_reason = F.when(~screening.is_accepted(), "parent_quarantined")
    key_outcomes = table.marked.select(
        key, table.new(key).alias("_new"), rejection_reason.alias("_fault")
    )
    if not include_reissued:
        return key_outcomes
    assigned_keys = key_outcomes.filter("_fault IS NULL")
    assigned_keys = assigned_keys.selectExpr(
        f"_new AS `{key}`", "'key_reissued' AS _fault"
    )
    return union_all([key_outcomes, assigned_keys.join(key_outcomes, key, "left_anti")])


def _remap_foreign_key(
    df: DataFrame,
    column: str,
    key_outcomes: DataFrame,
    reject_orphans: bool,
    like: DataFrame,
) -> DataFrame:
    joined = lookup(df, key_outcomes.toDF(column, "_new", "_fault"), column, like=like)
    joined = screening.reject_with_reason(joined, "missing_parent", F.col("_fault"))
    if reject_orphans:
        is_orphan = F.isnotnull(column) & F.isnull("_new")
        joined = screening.reject_where(joined, is_orphan, "missing_parent")
    return joined.withColumn(f"new_{column}", F.coalesce("_new", column)).drop(
        "_new", "_fault"
    )
