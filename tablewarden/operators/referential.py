"""Apply referential actions to child rows when a parent is deleted or its key changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import StrEnum
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match, is_true
from tablewarden.functions.statements import SEQ
from tablewarden.operators import screening
from tablewarden.operators.constraints import enforce, find_duplicate_keys
from tablewarden.operators.mutations import WriteResult, delete, delete_matching
from tablewarden.operators.relational import lookup, semi_join, with_match_flag
from tablewarden.operators.spec import ForeignKey
from tablewarden.plans.staging import stage

NEW_KEY = "new_key"
REMOVED = "removed"

_MATCHED = "_hit"


class ReferentialAction(StrEnum):
    """The action applied to child rows when their parent key is deleted or changed."""

    NO_ACTION = "no_action"
    CASCADE = "cascade"
    SET_NULL = "set_null"
    SET_DEFAULT = "set_default"


class ParentChildTables(NamedTuple):
    """The updated state of a parent table and its child table."""

    parents: DataFrame
    children: DataFrame


def has_default_parent(parents: DataFrame, fk: ForeignKey) -> bool:
    """Return whether the default parent used by ``SET_DEFAULT`` exists."""
    return not parents.filter(F.col(fk.parent_column) == F.lit(fk.default)).isEmpty()


def _get_action_violation(
    action: ReferentialAction, fk: ForeignKey, updated_parents: DataFrame
) -> tuple[str, str] | None:
    """Return the reason and message if the action would fail for any affected child, else None."""
    if action is ReferentialAction.NO_ACTION:
        return (
            "has_children",
            f"Rows of {fk.child} still point to these {fk.parent} keys.",
        )
    sets_null = action is ReferentialAction.SET_NULL or (
        action is ReferentialAction.SET_DEFAULT and fk.default is None
    )
    if sets_null:
        message = f"{fk.child}.{fk.column} can't be null."
        return ("required_column", message) if fk.required else None
    if action is ReferentialAction.SET_DEFAULT and not has_default_parent(
        updated_parents, fk
    ):
        return (
            "missing_default",
            f"{fk.parent} {fk.default} would not be there to take over.",
        )
    return None


def _validate_action(
    action: ReferentialAction,
    fk: ForeignKey,
    updated_parents: DataFrame,
    affected_children: DataFrame,
) -> None:
    if violation := _get_action_violation(action, fk, updated_parents):
        enforce(affected_children, *violation)


def delete_parents(
    parents: DataFrame,
    children: DataFrame,
    fk: ForeignKey,
    targets: DataFrame,
    action: ReferentialAction,
    flag_col: str | None = None,
) -> ParentChildTables:
    """Atomically delete the parents whose key is in ``targets``, raising on any violation.

    Only keys of existing parents are considered, so pre-existing orphans are left unchanged.
    The keys are staged so their size is known: a small key set avoids shuffling the children.
    If given, ``flag_col`` marks the remaining children whose parent was deleted.
    """
    action = ReferentialAction(action)
    delete_result = delete_matching(parents, targets, fk.parent_column)
    deleted_keys = stage(fk.parent_keys(delete_result.deleted))
    flagged = with_match_flag(children, deleted_keys, fk.column, _MATCHED, unique=True)
    _validate_action(
        action, fk, delete_result.rows, flagged.filter(_MATCHED).drop(_MATCHED)
    )
    if flag_col:
        flagged = flagged.withColumn(flag_col, F.col(_MATCHED))
    if action is ReferentialAction.CASCADE:
        return ParentChildTables(
            delete_result.rows, flagged.filter(~F.col(_MATCHED)).drop(_MATCHED)
        )
    replacement_key = fk.default if action is ReferentialAction.SET_DEFAULT else None
    updated_children = flagged.withColumn(
        fk.column, if_else(F.col(_MATCHED), replacement_key, F.col(fk.column))
    )
    return ParentChildTables(delete_result.rows, updated_children.drop(_MATCHED))


def run_deletes(
    parents: DataFrame,
    children: DataFrame,
    fk: ForeignKey,
    deletes: DataFrame,
    action_col: str,
) -> tuple[ParentChildTables, DataFrame]:
    """Apply single-parent deletes in ``seq`` order, each with the action in ``action_col``.

    The default parent is never deleted and no other parent gains children, so each delete can be
    validated independently. The first valid delete for each parent is applied. ``deletes`` must be
    deduplicated. Returns the updated tables and the screened deletes.
    """
    key = fk.parent_column
    requested_action = F.col(action_col)
    referenced_keys = children.select(F.col(fk.column).alias(key))
    parent_keys = with_match_flag(
        parents.select(key), referenced_keys, key, "_has_children"
    )
    rejection_rules = {
        "unknown_target": F.isnull("_has_children"),
        "default_parent": F.col(key) == F.lit(fk.default),
        "unknown_action": ~is_true(
            requested_action.isin([action.value for action in ReferentialAction])
        ),
    }
    screened = screening.reject_with_reason(
        lookup(deletes, parent_keys, key), "refused", first_match(rejection_rules)
    )
    for action in ReferentialAction:
        if violation := _get_action_violation(action, fk, parents):
            is_blocked = (requested_action == action.value) & F.col("_has_children")
            screened = screening.reject_where(
                screened, is_blocked, "refused", violation[0]
            )
    screened = stage(screened.drop("_has_children"))

    first_delete = F.min(F.struct(SEQ, requested_action.alias("action"))).alias(
        _MATCHED
    )
    applied_deletes = screening.accepted(screened).groupBy(key).agg(first_delete)
    is_already_deleted = F.col(SEQ) > F.col(_MATCHED)[SEQ]
    outcomes = lookup(screened, applied_deletes, key).withColumns(
        {
            screening.STATUS: if_else(
                is_already_deleted, "refused", F.col(screening.STATUS)
            ),
            screening.REASON: if_else(
                is_already_deleted, "already_deleted", F.col(screening.REASON)
            ),
        }
    )

    applied_action = F.col(_MATCHED)["action"]
    new_fk_value = F.when(applied_action.isNull(), F.col(fk.column))
    new_fk_value = new_fk_value.when(
        applied_action == ReferentialAction.SET_DEFAULT.value, fk.default
    )
    updated_children = (
        lookup(children, applied_deletes.withColumnRenamed(key, fk.column), fk.column)
        .filter(~is_true(applied_action == ReferentialAction.CASCADE.value))
        .withColumn(fk.column, new_fk_value)
    )
    updated_parents = parents.join(applied_deletes, key, "left_anti").select(
        parents.columns
    )
    return ParentChildTables(
        updated_parents, updated_children.drop(_MATCHED)
    ), outcomes.drop(_MATCHED)


def screen_key_changes(key_map: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Reject key map entries that can't be applied in one statement. Expects one per ``key``."""
    used_keys = parents.select(F.col(key).alias(NEW_KEY))
    parent_keys = parents.select(key, F.lit(True).alias("_known"))
    entries = stage(key_map.join(parent_keys, key, "left"))
    duplicate_new_keys = find_duplicate_keys(entries.filter("_known"), NEW_KEY)
    flagged = with_match_flag(entries, used_keys, NEW_KEY, "_taken", unique=True)
    flagged = with_match_flag(
        flagged, duplicate_new_keys, NEW_KEY, "_shared", unique=True, like=entries
    )
    rejection_rules = {
        "unknown_target": F.isnull("_known"),
        "new_key_null": F.isnull(NEW_KEY),
        "new_key_taken": F.col("_taken"),
        "new_key_shared": F.col("_shared"),
    }
    screened = screening.reject_with_reason(
        flagged, "dropped", first_match(rejection_rules)
    )
    return screened.drop("_known", "_taken", "_shared")


def change_keys(table: DataFrame, key: str, key_map: DataFrame) -> DataFrame:
    """Replace keys with their ``new_key``, raising if the result has duplicate or null keys."""
    joined = table.join(
        key_map.select(key, F.struct(NEW_KEY).alias(_MATCHED)), key, "left"
    )
    new_key = if_else(F.isnotnull(_MATCHED), F.col(_MATCHED)[NEW_KEY], F.col(key))
    rekeyed = joined.withColumn(key, new_key).select(table.columns)
    key_counts = rekeyed.groupBy(key).agg(F.count("*").alias("row_count"))
    violations = key_counts.filter(f"row_count > 1 OR `{key}` IS NULL").union(
        find_duplicate_keys(key_map, key)
    )
    enforce(violations, "duplicate", f"Values of {key} would not stay unique.")
    return rekeyed


def propagate_key_changes(
    children: DataFrame,
    updated_parents: DataFrame,
    fk: ForeignKey,
    key_map: DataFrame,
    action: ReferentialAction,
) -> DataFrame:
    """Apply ``action`` to the children of rekeyed parents, raising on any violation."""
    action = ReferentialAction(action)
    key_changes = key_map.select(
        F.col(fk.parent_column).alias(fk.column), F.col(NEW_KEY).alias(_MATCHED)
    )
    joined = lookup(children, key_changes, fk.column)
    _validate_action(
        action, fk, updated_parents, joined.filter(F.isnotnull(_MATCHED)).drop(_MATCHED)
    )
    replacement_keys = {
        ReferentialAction.CASCADE: F.col(_MATCHED),
        ReferentialAction.SET_DEFAULT: fk.default,
    }
    new_fk_value = if_else(
        F.isnotnull(_MATCHED), replacement_keys.get(action), F.col(fk.column)
    )
    return joined.withColumn(fk.column, new_fk_value).drop(_MATCHED)


def rekey_parents(
    parents: DataFrame,
    children: DataFrame,
    fk: ForeignKey,
    key_map: DataFrame,
    action: ReferentialAction,
) -> ParentChildTables:
    """Atomically rekey existing parents and apply ``action``, raising on any violation."""
    key_map = semi_join(key_map, parents, fk.parent_column, unique=True)
    updated_parents = change_keys(parents, fk.parent_column, key_map)
    return ParentChildTables(
        updated_parents,
        propagate_key_changes(children, updated_parents, fk, key_map, action),
    )


class _IntegrityCheck(NamedTuple):
    """A key lookup that a row fails when the SQL predicate ``fails`` is true.

    The predicate can use ``_found``, which indicates whether ``column`` has a match in ``keys``.
    """

    column: str
    keys: DataFrame
    fails: str = "NOT _found"


def _marked(df: DataFrame, checks: Sequence[_IntegrityCheck]) -> DataFrame:
    flagged = df.withColumn(REMOVED, F.lit(False))
    for column, keys, failure_sql in checks:
        flagged = with_match_flag(flagged, keys, column, "_found", unique=True, like=df)
        flagged = flagged.withColumn(
            REMOVED, F.expr(f"{REMOVED} OR ({failure_sql})")
        ).drop("_found")
    return flagged


def cascade_deletes(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    initial_deletes: Mapping[str, DataFrame],
) -> dict[str, WriteResult]:
    """Cascade deletes to all descendant rows.

    ``initial_deletes`` maps table names to deleted rows; the caller updates those tables.
    Each descendant in ``tables`` is processed once, in topological order. Deleted keys are staged
    at each level so that a small delete doesn't shuffle any table.
    """
    dependencies = {
        name: [fk.parent for fk in foreign_keys if fk.child == name] for name in tables
    }
    deleted, writes = dict(initial_deletes), {}
    for name in TopologicalSorter(dependencies).static_order():
        affected_fks = [
            fk for fk in foreign_keys if fk.child == name and fk.parent in deleted
        ]
        if affected_fks and name in tables and name not in initial_deletes:
            checks = [
                _IntegrityCheck(fk.column, fk.parent_keys(deleted[fk.parent]), "_found")
                for fk in affected_fks
            ]
            flagged = _marked(tables[name], checks)
            writes[name] = delete(flagged, F.col(REMOVED)).select(tables[name].columns)
            if key_columns := {
                fk.parent_column for fk in foreign_keys if fk.parent == name
            }:
                deleted[name] = stage(writes[name].deleted.select(*key_columns))
    return writes


def flag_integrity_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Flag as ``removed`` the minimal set of rows to delete to restore referential integrity.

    Deleting a row can orphan others or leave a parent childless, but no iteration is needed. A
    parent with a mandatory child is kept if and only if its own constraints hold and some child's
    *other* constraints hold. Each table is therefore evaluated once, after the tables its checks
    read. Cyclic dependencies between checks raise ``graphlib.CycleError``.
    """

    def get_parent_fks(
        name: str, exclude: ForeignKey | None = None
    ) -> list[ForeignKey]:
        return [fk for fk in foreign_keys if fk.child == name and fk != exclude]

    def get_mandatory_child_fks(name: str) -> list[ForeignKey]:
        return [fk for fk in foreign_keys if fk.parent == name and fk.mandatory]

    def build_parent_check(fk: ForeignKey) -> _IntegrityCheck:
        failure_sql = (
            "NOT _found" if fk.required else f"NOT _found AND `{fk.column}` IS NOT NULL"
        )
        return _IntegrityCheck(
            fk.column, fk.parent_keys(retained[fk.parent]), failure_sql
        )

    def build_child_check(fk: ForeignKey) -> _IntegrityCheck:
        valid_children = _marked(
            tables[fk.child], build_checks(fk.child, exclude=fk)
        ).filter(~F.col(REMOVED))
        referenced_keys = valid_children.select(
            F.col(fk.column).alias(fk.parent_column)
        ).distinct()
        return _IntegrityCheck(fk.parent_column, referenced_keys)

    def build_checks(
        name: str, exclude: ForeignKey | None = None
    ) -> list[_IntegrityCheck]:
        return [
            *map(build_parent_check, get_parent_fks(name, exclude)),
            *map(build_child_check, get_mandatory_child_fks(name)),
        ]

    def get_dependencies(name: str, exclude: ForeignKey | None = None) -> set[str]:
        child_dependencies = [
            get_dependencies(fk.child, exclude=fk)
            for fk in get_mandatory_child_fks(name)
        ]
        return {fk.parent for fk in get_parent_fks(name, exclude)}.union(
            *child_dependencies
        )

    retained, flagged = dict(tables), {}
    for name in TopologicalSorter(
        {name: get_dependencies(name) for name in tables}
    ).static_order():
        checks = build_checks(name)
        flagged[name] = _marked(tables[name], checks)
        if checks and any(fk.parent == name for fk in foreign_keys):
            flagged[name] = stage(flagged[name])
            retained[name] = flagged[name].filter(~F.col(REMOVED))
    return flagged
