"""Jobs that compare email and chip ID keys ignoring case and trailing spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.collation import SURVIVOR_ID, Collation, repoint_to_survivors
from tablewarden.operators.constraints import enforce
from tablewarden.operators.mutations import delete_matching
from tablewarden.operators.relational import anti_join, union_all, with_child_aggregates
from tablewarden.plans.staging import stage
from tablewarden.smarthome.inputs import read_inputs
from tablewarden.smarthome.model import RELATIONSHIPS
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.feeds import filter_new_rows
from tablewarden.sources.store import Append

MERGED_ACCOUNTS = "merged_accounts"
REQUEST_ACCOUNTS = "request_accounts"

_CHILD_TABLES = [link.child for link in RELATIONSHIPS if link.parent == "account"]


def _summarize_email_groups(
    collator: Collation,
    accounts: DataFrame,
    merge_map: DataFrame,
    children: Iterable[DataFrame],
    requests: DataFrame,
) -> DataFrame:
    """Aggregate by collated email, preferring an account's spelling over a request's."""
    child_keys = [df.selectExpr("account_id", "true AS child") for df in children]
    accounts_with_counts = with_child_aggregates(
        accounts.dropna(),
        union_all(
            [
                *child_keys,
                merge_map.selectExpr(f"{SURVIVOR_ID} AS account_id", "false AS child"),
            ]
        ),
        "account_id",
        twins=F.count_if(~F.col("child")),
        owned=F.count_if("child"),
    )
    email_groups = union_all([accounts_with_counts, requests]).groupBy(
        collator.key("email").alias("key")
    )
    return email_groups.agg(
        F.min(F.struct("seq", "email"))["email"].alias("email"),
        F.min("account_id").alias("account_id"),
        F.expr("coalesce(sum(twins + 1), 0) AS merged_accounts"),
        F.expr("coalesce(sum(owned), 0) AS child_rows"),
        F.count("seq").alias("request_count"),
    ).drop("key")


def _migrate(run: Run, collator: Collation) -> None:
    accounts = run.table("account")
    merge_map = duplicates = stage(collator.twins(accounts, "email", "account_id"))
    if MERGED_ACCOUNTS in run.store:
        previous_merges = run.table(MERGED_ACCOUNTS).withColumnRenamed(
            SURVIVOR_ID, "heir"
        )
        merge_map = duplicates.union(
            repoint_to_survivors(previous_merges, "heir", duplicates).rows
        )
    deletion = delete_matching(accounts, duplicates, "account_id")
    emails = stage(deletion.rows.select("account_id", "email"))
    enforce(
        collator.repeated(emails, "email"), "duplicate", "Kept accounts share an email."
    )
    child_updates = {
        name: repoint_to_survivors(run.table(name), "account_id", duplicates)
        for name in _CHILD_TABLES
    }

    requests, counters = filter_new_rows(
        run.input("device_request"), run.store, run.job
    )
    requests = stage(requests.select("seq", "email").dropna().distinct())
    tables = {
        MERGED_ACCOUNTS: merge_map,
        REQUEST_ACCOUNTS: Append(collator.lookup(requests, emails, "email")),
        **({} if duplicates.isEmpty() else {"account": deletion, **child_updates}),
    }
    report = _summarize_email_groups(
        collator,
        emails,
        merge_map,
        [update.rows for update in child_updates.values()],
        requests,
    )
    run.commit(tables, counters=counters, report=report)


@job
def email_collation_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collation: str | None = None,
) -> DataFrame:
    """Merge the accounts whose emails differ only in case or trailing spaces, and resolve requests.

    The lowest ID in each group of duplicates survives, and the other accounts' devices, members,
    groups and upgrades are reassigned to it. All five tables are updated in one commit, along with
    the ID mapping in ``merged_accounts`` and each request's account in ``request_accounts``.
    ``collation`` may name a Spark collation, such as ``UNICODE_CI_AI_RTRIM`` to also ignore
    accents. Returns one row per collated email across the accounts and the new requests.
    """
    job_name = "email_collation_migration"
    run = Run(spark, data_dir, out_dir, job_name, "device_request", collation=collation)
    if run.pending:
        _migrate(run, Collation(collation))
    return run.report()


@job
def chips_under_collation(
    spark: SparkSession, data_dir: str, *, collation: str = "UTF8_LCASE_RTRIM"
) -> DataFrame:
    """Check imported chip IDs for uniqueness under a Spark collation.

    Returns every line that has a chip ID as ``new``, or as a ``duplicate`` of a stored device or
    an earlier line. ``device_id`` is the lowest ID among stored devices with a matching chip ID.
    """
    devices, lines = read_inputs(spark, data_dir, "device", "device_import")
    collator = Collation(collation)
    stored_chips = devices.select("device_id", "chip_id")
    unique_chips = anti_join(
        stored_chips,
        collator.twins(stored_chips, "chip_id", "device_id"),
        "device_id",
        unique=True,
    )
    lines = stage(
        collator.lookup(
            lines.select("line_id", "chip_id").dropna(), unique_chips, "chip_id"
        )
    )
    lines = screening.finalize_status(
        collator.reject_duplicates(lines, "chip_id", "line_id", stored_chips), "new"
    )
    return lines.select("line_id", "chip_id", screening.STATUS, "device_id")
