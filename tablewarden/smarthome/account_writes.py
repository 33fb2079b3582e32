"""Apply the account change feed: limit updates, merges and key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.operators import referential, screening
from tablewarden.operators.constraints import find_duplicate_keys
from tablewarden.operators.mutations import update_from
from tablewarden.operators.referential import NEW_KEY, ReferentialAction
from tablewarden.operators.rekeying import rekey_model
from tablewarden.operators.relational import (
    get_latest_records,
    lookup,
    with_child_aggregates,
)
from tablewarden.operators.replay import StatementEffects, replay, with_existence_flag
from tablewarden.plans.staging import stage
from tablewarden.smarthome.model import (
    ACCOUNT,
    ACCOUNT_GUARDS,
    ACCOUNT_IDENTITY_GUARD,
    DEVICE_OWNER,
    RELATIONSHIPS,
)
from tablewarden.smarthome.model_keys import build_rekey_writes
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.feeds import filter_new_rows

LIMITS = ACCOUNT.only("users_count_limit", "devices_limit")


@job
def account_limit_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update device limits from the feed, and count each account's applied and rejected updates.

    An update is rejected if it also sets the ID or email, or if its limit is out of range.
    Lowering a limit does not remove any devices.
    """
    run = Run(spark, data_dir, out_dir, "account_limit_update", "account_change")
    updates = deduplicate_feed(
        run.input("account_change").filter(assigns("devices_limit"))
    )
    updates = screening.reject_protected_updates(updates, [ACCOUNT_IDENTITY_GUARD])
    updates = screening.reject_invalid(updates, LIMITS.only("devices_limit"))
    if run.pending:
        accepted = screening.accepted(updates)
        write = update_from(
            run.table("account"), accepted, "account_id", ["devices_limit"], "seq"
        )
        run.commit({"account": write}, screened=updates)
    return with_child_aggregates(
        run.table("account").select("account_id", "email", "devices_limit"),
        updates,
        "account_id",
        applied_count=F.count_if(screening.is_accepted()),
        refused_count=F.count(screening.REASON),
    )


@job
def account_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the account table, in ``seq`` order.

    Inserts are upserts: they overwrite the limits of an existing account. No-op statements are
    quarantined, and duplicate emails are written to ``shared_emails``. The last ``seq`` is
    committed with the table, so the feed may arrive in consecutive or overlapping batches.
    """
    run = Run(spark, data_dir, out_dir, "account_merge", "account_change")
    if run.pending:
        accounts = run.table("account")
        batch = filter_new_rows(run.input("account_change"), run.store, run.job)
        feed = screening.reject_invalid(
            batch.rows, ACCOUNT.only("account_id", *LIMITS.names)
        )
        feed = screening.reject_protected_updates(feed, ACCOUNT_GUARDS)
        is_valid = screening.is_accepted()
        effects = StatementEffects(
            sets={
                name: is_valid & (is_op("insert") | assigns(name))
                for name in LIMITS.names
            },
            creates=is_valid & is_op("insert") & F.isnotnull("email"),
            removes=is_valid & is_op("delete"),
        )
        merged = run.store.write(
            "account",
            ACCOUNT.conform(replay(accounts, feed, "account_id", effects).rows),
        )
        flagged = with_existence_flag(
            stage(deduplicate_feed(feed)), accounts, "account_id", effects
        )
        is_noop = ~F.col("present") & ~effects.creates
        reason = if_else(is_op("insert"), "email_null", "unknown_target")
        run.commit(
            {
                "account": merged,
                "shared_emails": find_duplicate_keys(merged.read(spark), "email"),
            },
            counters=batch.counters,
            screened=screening.reject_with_reason(
                flagged, "skipped", F.when(is_noop, reason)
            ).drop("present"),
        )
    return run.table("account").select(
        "account_id", "email", *LIMITS.names, "create_date"
    )


@job
def rekey_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    action: str = "cascade",
) -> DataFrame:
    """Change account keys under ``action``, and report how each action would affect every device.

    Only an account's latest key change is used. It is rejected if the new key is null, already in
    use or also requested by another account. Groups, memberships and upgrades require an account,
    so the change always cascades to them. Orphans that reference a new key are quarantined.
    Changes applied by an earlier batch are skipped, even if redelivered in different files.
    """
    action = ReferentialAction(action)
    run = Run(
        spark,
        data_dir,
        out_dir,
        "rekey_accounts",
        "account_change",
        action=action.value,
    )
    accounts = run.table_before("account")
    devices = run.table_before("device")
    feed, counters = filter_new_rows(
        run.input("account_change"), run.store_before(), run.job
    )
    key_changes = feed.filter(assigns("account_id"))
    key_changes = key_changes.select(
        "seq", "account_id", F.col("new_account_id").alias(NEW_KEY)
    )
    latest_changes = get_latest_records(key_changes, "account_id", "seq")
    latest_changes = stage(
        referential.screen_key_changes(latest_changes, accounts, "account_id")
    )
    key_map = screening.accepted(latest_changes).select("account_id", NEW_KEY)
    rekeyed = referential.change_keys(accounts, "account_id", key_map)
    if run.pending:
        writes = {}
        with run.refusals.attempt(f"change account keys under {action}"):
            key_maps = {"account": key_map}
            tables = rekey_model(
                run.model_tables(), RELATIONSHIPS, key_maps, keep_orphans=True
            )
            valid_devices = screening.accepted(tables["device"].marked).select(
                devices.columns
            )
            updated_devices = referential.propagate_key_changes(
                valid_devices, rekeyed, DEVICE_OWNER, key_map, action
            )
            writes = {**build_rekey_writes(run, tables), "device": updated_devices}
        run.commit(writes, counters=counters if writes else {}, screened=latest_changes)

    owner = F.col("account_id")
    is_rekeyed = F.isnotnull(NEW_KEY)
    default_owner = (
        DEVICE_OWNER.default
        if referential.has_default_parent(rekeyed, DEVICE_OWNER)
        else owner
    )
    return lookup(devices, key_map, "account_id").select(
        "device_id",
        owner.alias("old_account_id"),
        is_rekeyed.alias("blocks"),
        if_else(is_rekeyed, F.col(NEW_KEY), owner).alias("cascade_owner"),
        if_else(is_rekeyed, None, owner).alias("set_null_owner"),
        if_else(is_rekeyed, default_owner, owner).alias("set_default_owner"),
    )
