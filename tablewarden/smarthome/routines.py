"""SQL user-defined functions for querying accounts and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewarden.functions.routines import Routine
from tablewarden.operators.relational import with_child_counts
from tablewarden.smarthome.model import DEFAULT_NAME
from tablewarden.sources.catalog import create_temp_view

DEVICE_ROUTINES = (
    Routine(
        "is_device_named", "name STRING", "BOOLEAN", f"NOT (name <=> '{DEFAULT_NAME}')"
    ),
    Routine(
        "devices_by",
        "of_type INT, with_battery BOOLEAN",
        "TABLE",
        "SELECT chip_id, device_name FROM smarthome_devices "
        "WHERE device_type = of_type AND powered_by = with_battery",
    ),
)

COUNT_ROUTINES = (
    Routine(
        "account_device_counts", "", "TABLE", "SELECT * FROM smarthome_device_counts"
    ),
    Routine(
        "device_count",
        "owner STRING",
        "BIGINT",
        "coalesce((SELECT max(devices_count) FROM smarthome_device_counts WHERE email = owner), 0)",
    ),
)


def register_device_routines(devices: DataFrame) -> None:
    """Register ``devices_by(of_type, with_battery)`` on ``devices``, and ``is_device_named(name)``.

    A device counts as named if its name differs from the default, even if it is null.
    """
    create_temp_view(devices, "smarthome_devices")
    for routine in DEVICE_ROUTINES:
        routine.register(devices.sparkSession)


def register_count_routines(accounts: DataFrame, devices: DataFrame) -> None:
    """Offer the table ``account_device_counts()`` and the scalar ``device_count(email)``.

    Spark turns a column of calls to the scalar into one join against the counts.
    """
    owners = accounts.select("account_id", "email")
    counts = with_child_counts(owners, devices, "account_id", "devices_count")
    create_temp_view(counts, "smarthome_device_counts")
    for routine in COUNT_ROUTINES:
        routine.register(accounts.sparkSession)
