"""Jobs for the smart-home data model: accounts, their users and devices, and their change feeds.

A job is a function that takes a session and an input folder and returns a DataFrame. Importing
this package registers every job in ``JOBS``.
"""

from tablewarden.smarthome import (
    account_deletes,
    account_links,
    account_writes,
    audits,
    collated_keys,
    declared_tables,
    device_transactions,
    device_writes,
    estimates,
    full_replay,
    housekeeping,
    late_accounts,
    linked_devices,
    live_tables,
    loads,
    model_keys,
    onboarding,
    predictions,
    provisioning,
    quotas,
    reports,
    selections,
    split_accounts,
    split_devices,
    split_model,
    stored_views,
    streams,
    view_writes,
)
from tablewarden.smarthome.registry import JOBS, expected_sql

__all__ = [
    "JOBS",
    "account_deletes",
    "account_links",
    "account_writes",
    "audits",
    "collated_keys",
    "declared_tables",
    "device_transactions",
    "device_writes",
    "estimates",
    "expected_sql",
    "full_replay",
    "housekeeping",
    "late_accounts",
    "linked_devices",
    "live_tables",
    "loads",
    "model_keys",
    "onboarding",
    "predictions",
    "provisioning",
    "quotas",
    "reports",
    "selections",
    "split_accounts",
    "split_devices",
    "split_model",
    "stored_views",
    "streams",
    "view_writes",
]
