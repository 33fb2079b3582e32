"""Accounts partitioned horizontally across two databases by email suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import remainder_is
from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.operators import screening
from tablewarden.operators.fragments import FRAGMENT, Parts
from tablewarden.operators.mutations import Statement
from tablewarden.operators.relational import union_all
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.plans.staging import LoopState, stage
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_FRAGMENTS, EMAIL_SUFFIXES
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.datasets import Dataset, write_partitioned
from tablewarden.sources.store import Append

ACCOUNT_FRAGMENT_SPEC = ACCOUNT.only(
    "account_id", "email", "users_count_limit", "create_date"
)
FRAGMENT_TABLES = {name: f"{name}/account" for name in EMAIL_SUFFIXES}

# Statements that revise user limits, used by default if the caller provides none.
LIMIT_REVIEW_STATEMENTS = (
    Statement("delete", "users_count_limit < 2 OR create_date IS NULL"),
    Statement(
        "update",
        "users_count_limit < 20 AND create_date < DATE '2024-01-01'",
        {"users_count_limit": "users_count_limit + 5"},
    ),
    Statement(
        "update",
        "create_date < DATE '2022-01-01'",
        {"users_count_limit": "users_count_limit * 2"},
    ),
    Statement("update", assign={"create_date": "DATE '2025-04-01'"}),
    Statement("delete", "endswith(email, '.ru') AND users_count_limit > 10"),
)

_OUTPUT_COLUMNS = ["account_id", FRAGMENT, "email", "users_count_limit", "create_date"]


def _write_fragments(run: Run, routed: DataFrame) -> dict[str, Dataset]:
    """Write rows to their fragments in one pass, and return the datasets keyed by table name."""
    df = ACCOUNT_FRAGMENT_SPEC.conform(routed, FRAGMENT)
    datasets = write_partitioned(
        df, run.store.folder("account_fragments"), FRAGMENT, [*FRAGMENT_TABLES]
    )
    return {table: datasets[name] for name, table in FRAGMENT_TABLES.items()}


def _split_accounts(run: Run) -> None:
    """Overwrite both fragments with the current accounts, and store unrouted rows as rejects."""
    routed = ACCOUNT_FRAGMENTS.route(run.source("account"))
    tables = _write_fragments(run, screening.accepted(routed))
    run.store.commit(
        {**tables, "rejects/unrouted_accounts": screening.rejected(routed)}
    )


def load_account_fragments(run: Run) -> Parts:
    """Read the fragments, creating them from the account table on first use."""
    if any(table not in run.store for table in FRAGMENT_TABLES.values()):
        _split_accounts(run)
    return {name: run.table(table) for name, table in FRAGMENT_TABLES.items()}


@job
def account_fragments_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Partition accounts across two databases, then update, delete and read them as one table.

    Ids divisible by 3 get a user limit of 10, an update to their emails is rejected, and then all
    accounts with that limit are deleted. Both databases expose the union as ``account_view``,
    which reflects subsequent writes to the fragments.
    """
    run = Run(spark, data_dir, out_dir, "account_fragments_lifecycle")
    _split_accounts(run)
    fragments = load_account_fragments(run)
    is_multiple_of_three = remainder_is(F.col("account_id"), 3)
    for assignments in ({"users_count_limit": 10}, {"email": "moved@example.com"}):
        with run.refusals.attempt(f"assign {', '.join(assignments)} in the fragments"):
            fragments = ACCOUNT_FRAGMENTS.update(
                fragments, is_multiple_of_three, assignments
            )
    fragments = ACCOUNT_FRAGMENTS.delete(fragments, F.col("users_count_limit") == 10)
    run.commit({FRAGMENT_TABLES[name]: df for name, df in fragments.items()})

    databases = {name: f"{namespace or run.namespace}_{name}" for name in fragments}
    table_names = {
        name: run.publish(FRAGMENT_TABLES[name], databases[name], "account")
        for name in fragments
    }
    selects = [
        f"SELECT *, '{name}' AS {FRAGMENT} FROM {{{name}}}" for name in fragments
    ]
    for database in databases.values():
        view = run.store.publish_view(
            f"{database}.account_view", " UNION ALL ".join(selects), **table_names
        )
    return view.select(_OUTPUT_COLUMNS)


@job
def fragment_route_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's inserts to their fragments, enforcing unique ids and emails across both.

    Returns every insert as ``stored``, ``unrouted``, ``invalid`` or ``duplicate``.
    """
    run = Run(spark, data_dir, out_dir, "fragment_route_insert", "account_change")
    if run.pending:
        fragments = load_account_fragments(run)
        feed = run.input("account_change")
        inserts = feed.filter(is_op("insert")).select(
            "seq", *ACCOUNT_FRAGMENT_SPEC.names
        )
        inserts = ACCOUNT_FRAGMENTS.screen_inserts(
            fragments, inserts, ACCOUNT_FRAGMENT_SPEC, "seq"
        )
        inserts = stage(screening.finalize_status(inserts, "stored"))
        datasets = _write_fragments(run, screening.accepted(inserts))
        run.commit(
            {table: Append(dataset) for table, dataset in datasets.items()},
            screened=inserts,
            report=inserts.select("seq", "account_id", "email", FRAGMENT, "status"),
        )
    return run.report()


@job
def fragment_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's deletes and user limit updates to both fragments, and return their union."""
    run = Run(spark, data_dir, out_dir, "fragment_apply_changes", "account_change")
    if run.pending:
        feed = run.input("account_change").filter(is_op("update", "delete"))
        feed = screening.reject_protected_updates(feed, ACCOUNT_FRAGMENTS.guards)
        feed = screening.reject_invalid(
            feed, ACCOUNT_FRAGMENT_SPEC.only("users_count_limit"), assigns
        )
        accounts = ACCOUNT_FRAGMENTS.union(load_account_fragments(run))
        effects = StatementEffects.without_inserts(["users_count_limit"])
        result = replay(accounts, screening.accepted(feed), "account_id", effects)
        run.commit(
            _write_fragments(run, result.rows),
            screened=deduplicate_feed(screening.rejected(feed)),
        )
    return ACCOUNT_FRAGMENTS.union(load_account_fragments(run)).select(_OUTPUT_COLUMNS)


@job
def fragment_write_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statements: Sequence[Statement] = LIMIT_REVIEW_STATEMENTS,
) -> DataFrame:
    """Run update and delete statements on the stored fragments as if they were one table.

    Statements are applied sequentially. An update is rejected in both fragments if it assigns a
    protected column or an out-of-range limit. Returns the last state of every account, with the
    number of the statement that deleted it, if any. Both fragments are committed atomically.
    """
    run = Run(spark, data_dir, out_dir, "fragment_write_where")
    fragments, deleted_dfs, state = load_account_fragments(run), [], LoopState()
    output_columns = ["account_id", FRAGMENT, "users_count_limit", "deleted_by"]
    for number, statement in enumerate(statements, 1):
        condition = statement.condition
        with run.refusals.attempt(str(statement)):
            if statement.op == "update":
                fragments = ACCOUNT_FRAGMENTS.update(
                    fragments, condition, statement.assignments, ACCOUNT_FRAGMENT_SPEC
                )
            else:
                to_delete = ACCOUNT_FRAGMENTS.union(fragments).filter(condition)
                deleted_dfs.append(
                    stage(
                        to_delete.withColumn("deleted_by", F.lit(number)).select(
                            output_columns
                        )
                    )
                )
                fragments = ACCOUNT_FRAGMENTS.delete(fragments, condition)
            # Truncate lineage so each statement does not replan and recompute all previous ones.
            if number < len(statements):
                fragments = ACCOUNT_FRAGMENTS.split(
                    state.advance(ACCOUNT_FRAGMENTS.union(fragments))
                )
    run.commit({FRAGMENT_TABLES[name]: df for name, df in fragments.items()})
    remaining = ACCOUNT_FRAGMENTS.union(load_account_fragments(run)).selectExpr(
        "*", "int(NULL) AS deleted_by"
    )
    return union_all([remaining, *deleted_dfs]).select(output_columns)
