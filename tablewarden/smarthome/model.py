"""Smart-home data model: schemas and constraints for accounts, users and devices."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import in_list
from tablewarden.functions.text import is_upper, matches_like, message
from tablewarden.operators.fragments import ColumnFragments, RowFragments
from tablewarden.operators.quota import EXCEEDED
from tablewarden.operators.rules import derive_on_insert
from tablewarden.operators.spec import (
    ComputedDefault,
    Field,
    ForeignKey,
    UpdateGuard,
    TableSpec,
)
from tablewarden.operators.views import JoinedView

# Default business date for jobs, fixed so that reruns are reproducible.
BUSINESS_DAY = date(2025, 4, 1)

# Device types.
SPEAKER, LIGHT, AIR_CONTROLLER = 1, 2, 3
DEVICE_TYPES = {SPEAKER: "speaker", LIGHT: "light", AIR_CONTROLLER: "air controller"}

# Column defaults.
DEFAULT_NAME = "Device"
DEFAULT_OWNER = 1
DEFAULT_LIMIT = 5

# LIKE patterns for the email suffixes of the two account fragments.
EMAIL_SUFFIXES = {"ru": "%.ru", "com": "%.com"}

# Audit message prefix for a deleted device: "A device was deleted with the name ".
DELETE_NOTICE = "Было удалено устройство с именем "

# Quota message prefix and suffix: "No more devices can be added to account <email>".
QUOTA_NOTICE = ("В аккаунт ", " больше нельзя добавить устройства")

UNSIGNED_BYTE_RANGE = (0, 255)


def _has_known_suffix(email: Column) -> Column:
    return matches_like(email, EMAIL_SUFFIXES["ru"]) | matches_like(
        email, EMAIL_SUFFIXES["com"]
    )


ACCOUNT = TableSpec(
    "account",
    (
        Field("account_id", "bigint", required=True),
        Field("email", "string", required=True, max_length=100),
        Field(
            "users_count_limit",
            "smallint",
            default=DEFAULT_LIMIT,
            bounds=UNSIGNED_BYTE_RANGE,
        ),
        Field(
            "devices_limit",
            "smallint",
            default=DEFAULT_LIMIT,
            bounds=UNSIGNED_BYTE_RANGE,
        ),
        Field("last_login_date", "date"),
        Field("create_date", "date", default=ComputedDefault.TODAY),
        Field("creator_id", "bigint"),
    ),
    keys=(("account_id",), ("email",)),
)

DEVICE = TableSpec(
    "device",
    (
        Field("device_id", "bigint", required=True),
        Field(
            "chip_id", "string", required=True, max_length=16, checks={"case": is_upper}
        ),
        Field("device_name", "string", default=DEFAULT_NAME, max_length=20),
        Field("description", "string", default="", max_length=100),
        Field(
            "device_type",
            "smallint",
            required=True,
            bounds=UNSIGNED_BYTE_RANGE,
            checks={"check": lambda value: in_list(value, DEVICE_TYPES)},
        ),
        Field("powered_by", "boolean", default=False),
        Field("account_id", "bigint", default=DEFAULT_OWNER),
    ),
    keys=(("device_id",), ("chip_id",)),
)

APP_USER = TableSpec(
    "app_user",
    (
        Field("user_id", "bigint", required=True),
        Field("phone_number", "string", required=True, max_length=20),
        Field("first_name", "string", required=True, max_length=20),
        Field("surname", "string", required=True, max_length=20),
        Field("birth_date", "date"),
    ),
    keys=(("user_id",), ("phone_number",)),
)

DEVICE_GROUP = TableSpec(
    "device_group",
    (
        Field("group_id", "bigint", required=True),
        Field("email", "string", required=True, max_length=100),
        Field("group_name", "string", required=True, max_length=20),
        Field("account_id", "bigint", required=True),
        Field("priority", "int", required=True),
    ),
    keys=(("group_id",), ("email", "group_name")),
)

PLUS_UPGRADE = TableSpec(
    "plus_upgrade",
    (
        Field("account_id", "bigint", required=True),
        Field("create_date", "date", required=True),
        Field("price", "decimal(19,4)", required=True),
        Field("expiration_date", "date", required=True),
        Field(
            "new_users_count_limit",
            "smallint",
            required=True,
            bounds=UNSIGNED_BYTE_RANGE,
        ),
    ),
    keys=(("account_id",),),
)


def _junction_table_spec(name: str, *id_cols: str) -> TableSpec:
    return TableSpec(
        name,
        tuple(Field(column, "bigint", required=True) for column in id_cols),
        (id_cols,),
    )


ACCOUNT_USER = _junction_table_spec("account_user", "user_id", "account_id")
FAVOURITE = _junction_table_spec("favourite", "user_id", "device_id")
GROUP_DEVICE = _junction_table_spec("group_device", "group_id", "device_id")

TABLES = {
    spec.name: spec
    for spec in (
        ACCOUNT,
        DEVICE,
        APP_USER,
        ACCOUNT_USER,
        FAVOURITE,
        DEVICE_GROUP,
        GROUP_DEVICE,
        PLUS_UPGRADE,
    )
}

# Columns validated on every device insert path.
DEVICE_VALUES = DEVICE.only("chip_id", "device_name", "device_type")

# Account spec that requires the email to route to one of the fragments.
ROUTED_ACCOUNT = ACCOUNT.alter("email", checks={"suffix": _has_known_suffix})

DEVICE_OWNER = ForeignKey(
    "device", "account_id", "account", "account_id", default=DEFAULT_OWNER
)
REQUIRED_OWNER = replace(DEVICE_OWNER, required=True)
ACCOUNT_CREATOR = ForeignKey(
    "account", "creator_id", "app_user", "user_id", required=True
)


def _required_foreign_key(
    child: str, parent: TableSpec, mandatory: bool = False
) -> ForeignKey:
    return ForeignKey(
        child, parent.key, parent.name, parent.key, True, mandatory=mandatory
    )


RELATIONSHIPS = (
    DEVICE_OWNER,
    _required_foreign_key("device_group", ACCOUNT),
    _required_foreign_key("plus_upgrade", ACCOUNT),
    _required_foreign_key("account_user", ACCOUNT, mandatory=True),
    _required_foreign_key("account_user", APP_USER),
    _required_foreign_key("favourite", APP_USER),
    _required_foreign_key("favourite", DEVICE),
    _required_foreign_key("group_device", DEVICE),
    _required_foreign_key("group_device", DEVICE_GROUP, mandatory=True),
)


def _immutable_parameters_guard(*columns: str) -> UpdateGuard:
    return UpdateGuard("parameters", columns, "A device's parameters are fixed.")


_PARAMETERS_GUARD = _immutable_parameters_guard("chip_id", "device_type", "powered_by")
_OWNER = UpdateGuard("owner", ("email",), "A device can't move to another account.")

# Immutable columns of each writable device table and view, in evaluation order.
DEVICE_GUARDS = {
    "device_table": (_PARAMETERS_GUARD,),
    "joined_view": (_OWNER, _PARAMETERS_GUARD),
    "halves_view": (
        UpdateGuard("key", ("device_id",), "A device keeps its id."),
        _PARAMETERS_GUARD,
    ),
    "linked_table": (
        _immutable_parameters_guard(
            "device_id", "chip_id", "device_type", "account_id"
        ),
    ),
    "linked_view": (_OWNER, _immutable_parameters_guard("chip_id", "device_type")),
}

ACCOUNT_IDENTITY_GUARD = UpdateGuard(
    "identity", ("account_id", "email"), "An account keeps its id and email."
)
ACCOUNT_GUARDS = (
    ACCOUNT_IDENTITY_GUARD,
    UpdateGuard("create_date", ("create_date",), "An account keeps its creation date."),
)

ACCOUNT_DEVICES = JoinedView(ACCOUNT, DEVICE, "email", DEVICE_GUARDS["joined_view"])
ACCOUNT_FRAGMENTS = RowFragments("email", EMAIL_SUFFIXES, ACCOUNT_GUARDS)
DEVICE_FRAGMENTS = ColumnFragments(
    "device_id",
    {
        "info": ("device_name", "description"),
        "parameters": ("chip_id", "device_type", "powered_by"),
    },
    DEVICE_GUARDS["halves_view"],
)


def numbered_name() -> Column:
    """Return the default name followed by the device ID."""
    return message(DEFAULT_NAME, " ", F.col("device_id"))


def number_default_names(new_devices: DataFrame) -> DataFrame:
    """Append the device ID to the default name of new devices to disambiguate them."""
    has_default_name = F.col("device_name") == DEFAULT_NAME
    return derive_on_insert(
        new_devices, "device_name", has_default_name, numbered_name()
    )


def quota_notice() -> Column:
    """Return the message for the sender of an over-quota request, or null for other requests."""
    prefix, suffix = QUOTA_NOTICE
    return F.when(F.col("status") == EXCEEDED, message(prefix, F.col("email"), suffix))


def build_deletion_audit(deleted: DataFrame, prefix: str = DELETE_NOTICE) -> DataFrame:
    """Return an audit row per deleted device, with the deletion's ``seq`` if any and a message."""
    audit_spec = replace(DEVICE, fields=(*DEVICE.fields, Field("seq", "bigint")))
    return audit_spec.conform(deleted).withColumn(
        "message", message(prefix, F.col("device_name"))
    )
