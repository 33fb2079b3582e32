"""Erase accounts and devices from the table copies that other jobs maintain in the same store.

A copy retains its original IDs, which a key change may since have reassigned to other records.
Its rows are therefore matched on email and chip ID, which key changes do not affect.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewarden.operators.relational import semi_join, anti_join, union_all
from tablewarden.plans.staging import stage
from tablewarden.smarthome import split_accounts, split_devices, split_model
from tablewarden.smarthome.provisioning import CROSS_DATABASE_TABLES
from tablewarden.smarthome.quotas import LINKED_VIEW
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import LIMIT_CONFLICTS, VIEWS


class _TableCopy(NamedTuple):
    """Account and device tables that were created together and therefore share IDs."""

    accounts: Sequence[str] = ()
    devices: Sequence[str] = ()


_TABLE_COPIES = (
    _TableCopy(accounts=[*split_accounts.FRAGMENT_TABLES.values()]),
    _TableCopy(devices=[*split_devices.DEVICE_FRAGMENT_TABLES.values()]),
    _TableCopy(
        [*split_model.ACCOUNT_FRAGMENT_TABLES.values()],
        [*split_model.HALF_TABLES.values()],
    ),
    _TableCopy([CROSS_DATABASE_TABLES["account"]], [CROSS_DATABASE_TABLES["device"]]),
    _TableCopy([LINKED_VIEW.parent.name], [LINKED_VIEW.child.name]),
)


def erase_from_copies(
    run: Run, accounts: DataFrame, devices: DataFrame
) -> dict[str, DataFrame]:
    """Return the store's fragment and linked tables with the given accounts and devices removed.

    A device that exists only in a copy is deleted when its owner in that copy is deleted.
    """
    stored_copies = [
        _TableCopy(*[[name for name in names if name in run.store] for names in copy])
        for copy in _TABLE_COPIES
    ]
    if not any(copy.accounts or copy.devices for copy in stored_copies):
        return {}
    emails = stage(accounts.select("email"))
    chips = stage(devices.select("chip_id"))
    tables = {}
    for copy in stored_copies:
        tables |= {
            name: anti_join(run.table(name), emails, "email") for name in copy.accounts
        }
        erased_accounts = [
            semi_join(run.table(name), emails, "email") for name in copy.accounts
        ]
        erasure_keys = [
            ("chip_id", chips),
            *[("account_id", df) for df in erased_accounts],
        ]
        device_tables = {name: run.table(name) for name in copy.devices}
        matches = [
            semi_join(df, keys, join_key).select("device_id")
            for df in device_tables.values()
            for join_key, keys in erasure_keys
            if join_key in df.columns
        ]
        if matches:
            erased_device_ids = stage(union_all(matches))
            tables |= {
                name: anti_join(df, erased_device_ids, "device_id")
                for name, df in device_tables.items()
            }
    return tables


def find_other_pii_tables(run: Run, erased_from: Collection[str]) -> list[str]:
    """List the store's other tables with emails or chip IDs, such as reports, rejects or audits."""
    other_tables = [name for name in run.store.table_names if name not in erased_from]
    synced_tables = {*VIEWS, LIMIT_CONFLICTS}
    return [
        name
        for name in other_tables
        if name not in synced_tables
        and {"email", "chip_id"} & {*run.table(name).columns}
    ]
