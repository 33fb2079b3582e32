"""Row-by-row reference implementations for testing the set-based, order-dependent jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

DEVICE_COLUMNS = [
    "device_id",
    "chip_id",
    "device_name",
    "description",
    "device_type",
    "powered_by",
    "account_id",
]
DEFAULTS = {
    "device_name": "Device",
    "description": "",
    "powered_by": False,
    "account_id": 1,
}
LIMITS = ["users_count_limit", "devices_limit"]
VALIDATORS = {
    "device_id": lambda value: value is not None,
    "chip_id": lambda value: value is not None
    and value == value.upper()
    and len(value) <= 16,
    "device_name": lambda value: len(value or "") <= 20,
    "description": lambda value: len(value or "") <= 100,
    "device_type": lambda value: value in (1, 2, 3),
    "email": lambda value: value is not None and len(value) <= 100,
    "users_count_limit": lambda value: 0 <= (value or 0) <= 255,
    "devices_limit": lambda value: 0 <= (value or 0) <= 255,
}
VALIDATED_COLUMNS = ["chip_id", "device_name", "device_type"]

Inputs = dict[str, list[dict]]


def is_valid(row: dict, columns: Iterable[str]) -> bool:
    return all(VALIDATORS[name](row[name]) for name in columns if name in VALIDATORS)


def deduplicate_and_sort(feed: list[dict]) -> list[dict]:
    return [row for _, row in sorted({row["seq"]: row for row in feed}.items())]


def index_by_key(rows: list[dict], key: str) -> dict:
    return {row[key]: dict(row) for row in rows}


def group_import_batches(inputs: Inputs) -> list[tuple[int, list[dict]]]:
    batches = defaultdict(list)
    for line in sorted(inputs["device_import"], key=lambda line: line["line_id"]):
        defaults = {
            name: value for name, value in DEFAULTS.items() if name in line["omitted"]
        }
        batches[line["batch_id"]].append(line | defaults)
    return sorted(batches.items())


def is_valid_batch(
    lines: list[dict], columns: list[str], existing_chip_ids: set, accounts
) -> bool:
    batch_chip_ids = {line["chip_id"] for line in lines}
    accounts_valid = all(
        line["account_id"] is None or line["account_id"] in accounts for line in lines
    )
    values_valid = all(is_valid(line, columns) for line in lines)
    return (
        values_valid
        and accounts_valid
        and len(batch_chip_ids) == len(lines)
        and not batch_chip_ids & existing_chip_ids
    )


def committed_transactions(inputs: Inputs) -> list[list[dict]]:
    pending = defaultdict(list)
    closed_txn_ids = set()
    committed = []
    for row in deduplicate_and_sort(inputs["device_change"]):
        if row["txn_id"] in closed_txn_ids:
            continue
        if row["op"] in ("commit", "rollback"):
            closed_txn_ids.add(row["txn_id"])
            committed += [pending[row["txn_id"]]] if row["op"] == "commit" else []
        else:
            pending[row["txn_id"]].append(row)
    return committed


def run_statement(devices: dict, row: dict) -> bool:
    """Apply one statement to ``devices`` and return whether it affected a row."""
    key = row["device_id"]
    if key is None or (key in devices) == (row["op"] == "insert"):
        return False
    if row["op"] == "insert":
        devices[key] = {name: row[name] for name in DEVICE_COLUMNS}
    elif row["op"] == "update":
        devices[key].update(
            {name: row[name] for name in DEVICE_COLUMNS[1:] if name in row["assigned"]}
        )
    else:
        del devices[key]
    return True


def device_append_statements(inputs: Inputs) -> list[tuple]:
    accounts = index_by_key(inputs["account"], "account_id")
    chip_ids = set(index_by_key(inputs["device"], "chip_id"))
    last_id = max(index_by_key(inputs["device"], "device_id"), default=0)
    report = []
    for batch_id, lines in group_import_batches(inputs):
        if is_valid_batch(lines, VALIDATED_COLUMNS, chip_ids, accounts):
            report.append(
                (batch_id, len(lines), True, last_id + 1, last_id + len(lines))
            )
            last_id += len(lines)
            chip_ids |= {line["chip_id"] for line in lines}
        else:
            report.append((batch_id, len(lines), False, None, None))
    return report


def transaction_replay(inputs: Inputs) -> list[tuple]:
    devices = index_by_key(inputs["device"], "device_id")
    for statements in committed_transactions(inputs):
        for row in statements:
            run_statement(devices, row)
    return [
        tuple(device[name] for name in DEVICE_COLUMNS) for device in devices.values()
    ]


def account_merge(inputs: Inputs) -> list[tuple]:
    accounts = index_by_key(inputs["account"], "account_id")
    for row in deduplicate_and_sort(inputs["account_change"]):
        key, op = row["account_id"], row["op"]
        if key is None or not is_valid(row, LIMITS):
            continue
        if key not in accounts:
            if op == "insert" and row["email"] is not None:
                accounts[key] = dict(row)
        elif op == "delete":
            del accounts[key]
        elif op == "insert":
            accounts[key].update({name: row[name] for name in LIMITS})
        elif not {"account_id", "email", "create_date"} & set(row["assigned"]):
            accounts[key].update(
                {name: row[name] for name in LIMITS if name in row["assigned"]}
            )
    output_columns = ["account_id", "email", *LIMITS, "create_date"]
    return [
        tuple(account[name] for name in output_columns) for account in accounts.values()
    ]


def replay_accounts(inputs: Inputs) -> dict[int, str | None]:
    """Return each account's email after unvalidated inserts, deletes, updates and key changes."""
    emails = {row["account_id"]: row["email"] for row in inputs["account"]}
    for row in deduplicate_and_sort(inputs["account_change"]):
        key = row["account_id"]
        new_key = row["new_account_id"]
        if row["op"] == "insert" and key is not None:
            emails.setdefault(key, row["email"])
        elif row["op"] == "delete":
            emails.pop(key, None)
        elif row["op"] == "update" and key in emails:
            if "email" in row["assigned"]:
                emails[key] = row["email"]
            if (
                "account_id" in row["assigned"]
                and new_key is not None
                and new_key not in emails
            ):
                emails[new_key] = emails.pop(key)
    return emails


def stream_joined_view_upkeep(inputs: Inputs) -> list[tuple]:
    emails = replay_accounts(inputs)
    devices = index_by_key(inputs["device"], "device_id")
    for row in deduplicate_and_sort(inputs["device_change"]):
        if row["op"] in ("insert", "update", "delete"):
            run_statement(devices, row)
    return [
        (
            key,
            row["account_id"],
            emails[row["account_id"]],
            row["device_name"],
            row["device_type"],
        )
        for key, row in devices.items()
        if row["account_id"] in emails
    ]


def quota_admission_live(inputs: Inputs) -> list[tuple]:
    emails = {row["account_id"]: row["email"] for row in inputs["account"]}
    limits = {row["email"]: row["devices_limit"] for row in inputs["account"]}
    owner_emails = {
        row["device_id"]: emails.get(row["account_id"]) for row in inputs["device"]
    }
    device_counts = Counter(owner_emails.values())
    feeds = ["account_change", "device_change", "device_request"]
    events = {(row["seq"], feed): row for feed in feeds for row in inputs[feed]}
    decisions = []
    for (seq, feed), row in sorted(events.items()):
        if feed == "device_request" and row["email"] is not None:
            email = row["email"]
            limit = limits.get(row["email"], 5)
            admitted = limit is not None and device_counts[email] < limit
            decisions.append((seq, email, device_counts[email], limit, admitted))
            device_counts[email] += admitted
        elif (
            feed == "device_change"
            and row["op"] == "delete"
            and row["device_id"] in owner_emails
        ):
            device_counts[owner_emails.pop(row["device_id"])] -= 1
        elif (
            feed == "account_change"
            and row["op"] == "update"
            and row["account_id"] in emails
        ):
            if {"devices_limit", "account_id", "email"} & set(row["assigned"]) == {
                "devices_limit"
            }:
                limits[emails[row["account_id"]]] = row["devices_limit"]
    return decisions


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def account_sharing_components(inputs: Inputs) -> list[tuple]:
    emails = {row["account_id"]: row["email"] for row in inputs["account"]}
    first_account_by_user = {}
    edges = [
        (
            first_account_by_user.setdefault(row["user_id"], row["account_id"]),
            row["account_id"],
        )
        for row in inputs["account_user"]
        if row["user_id"] is not None and row["account_id"] in emails
    ]

    def spans_both_domains(component: set) -> bool:
        return all(
            any(emails[key].endswith(suffix) for key in component)
            for suffix in (".ru", ".com")
        )

    components = connected_components(emails, edges).items()
    return [
        (key, min(component), len(component), spans_both_domains(component))
        for key, component in components
    ]


def model_repair(inputs: Inputs) -> list[tuple]:
    constraints = {
        "account": {
            "creator_id": ("app_user", "user_id"),
            "account_id": "account_user",
        },
        "device": {"account_id": "account"},
        "device_group": {"account_id": "account", "group_id": "group_device"},
        "plus_upgrade": {"account_id": "account"},
        "account_user": {"user_id": "app_user", "account_id": "account"},
        "favourite": {"user_id": "app_user", "device_id": "device"},
        "group_device": {"group_id": "device_group", "device_id": "device"},
    }
    tables = dict(inputs)
    removed = Counter()
    previous_total = None
    while removed.total() != previous_total:
        previous_total = removed.total()
        for name, references in constraints.items():
            for column, target in references.items():
                ref_table, ref_column = (
                    target if isinstance(target, tuple) else (target, column)
                )
                valid_keys = {row[ref_column] for row in tables[ref_table]} - {None}
                valid_keys |= {None} if name == "device" else set()
                for row in tables[name]:
                    if row[column] not in valid_keys:
                        first, second, *rest = row.values()
                        removed[name, first, None if rest else second] += 1
                tables[name] = [
                    row for row in tables[name] if row[column] in valid_keys
                ]
    return [(*key, count) for key, count in removed.items()]


def stored_views_follow_writes(inputs: Inputs) -> list[tuple]:
    accounts, devices = index_by_key(inputs["account"], "account_id"), index_by_key(
        inputs["device"], "device_id"
    )

    def snapshot_views() -> Counter:
        limits = [
            (a["email"], a["users_count_limit"], None, None, None)
            for a in accounts.values()
        ]
        names = [
            (d["device_name"], d["device_type"], d["powered_by"])
            for d in devices.values()
        ]
        rows = [("account_limit", *row) for row in limits]
        return Counter(rows + [("device_by_name", None, None, *row) for row in names])

    snapshots = [snapshot_views()]
    for row in deduplicate_and_sort(inputs["device_change"]):
        if row["op"] in ("insert", "update", "delete"):
            assigned = {"device_name"}.intersection(row["assigned"])
            run_statement(devices, row | {"assigned": assigned})
    snapshots.append(snapshot_views())
    seen_emails = {None, *index_by_key(inputs["account"], "email")}
    for row in deduplicate_and_sort(inputs["account_change"]):
        key = row["account_id"]
        if row["op"] == "insert":
            if (
                key is not None
                and key not in accounts
                and row["email"] not in seen_emails
            ):
                accounts[key] = dict(row)
            seen_emails.add(row["email"])
        elif key in accounts and row["op"] == "delete":
            del accounts[key]
            devices = {
                device_id: device
                for device_id, device in devices.items()
                if device["account_id"] != key
            }
        elif key in accounts and "users_count_limit" in row["assigned"]:
            accounts[key]["users_count_limit"] = row["users_count_limit"]
    snapshots.append(snapshot_views())
    return [
        (*row, *(counts[row] for counts in snapshots))
        for row in set().union(*snapshots)
    ]


class FullReplay:
    """Replay the feeds one at a time, each in order. ``applied`` tracks the successful writes."""

    def __init__(self, inputs: Inputs):
        self.accounts = index_by_key(inputs["account"], "account_id")
        self.devices = index_by_key(inputs["device"], "device_id")
        self.applied = set()
        self.deleted_devices = []
        self.deleted_accounts = set()

        def get_max_id(key: str, *tables: str) -> int:
            return max(
                (row[key] or 0 for name in tables for row in inputs[name]), default=0
            )

        child_tables = ["device", "account_user", "device_group", "plus_upgrade"]
        self.last_account = get_max_id(
            "account_id", "account", "account_change", *child_tables
        )
        self._write_accounts(deduplicate_and_sort(inputs["account_change"]))
        child_tables = ["favourite", "group_device"]
        self.last_device = get_max_id(
            "device_id", "device", "device_change", *child_tables
        )
        self._run_transactions(committed_transactions(inputs))
        self._import(group_import_batches(inputs))
        self._admit(deduplicate_and_sort(inputs["device_request"]))

    def _chips(self) -> set:
        return {device["chip_id"] for device in self.devices.values()}

    def _add(self, key: int, row: dict) -> None:
        name = f"Device {key}" if row["device_name"] == "Device" else row["device_name"]
        self.devices[key] = row | {"device_id": key, "device_name": name}
        self.last_device = max(self.last_device, key)

    def _write_accounts(self, feed: list[dict]) -> None:
        original_ids = set(self.accounts)
        for row in feed:
            key, assigned = row["account_id"], row["assigned"]
            if row["op"] == "insert":
                succeeded = self._insert_account(row)
            elif key not in self.accounts:
                succeeded = False
            elif row["op"] == "delete":
                succeeded = self._delete_account(
                    key, row["fk_action"], original_ids - self.deleted_accounts
                )
            elif succeeded := set(assigned) <= set(LIMITS) and is_valid(row, assigned):
                self.accounts[key].update({name: row[name] for name in assigned})
            if succeeded:
                self.applied.add(("account_change", row["seq"]))

    def _insert_account(self, row: dict) -> bool:
        if (key := row["account_id"]) is None:
            key = self.last_account = self.last_account + 1
        is_duplicate = key in self.accounts or row["email"] in index_by_key(
            self.accounts.values(), "email"
        )
        valid = is_valid(row, ["email", *LIMITS]) and row["email"].endswith(
            (".ru", ".com")
        )
        if is_duplicate or not valid:
            return False
        self.accounts[key] = row | {"account_id": key}
        return True

    def _delete_account(
        self, key: int, fk_action: str | None, original_ids: set
    ) -> bool:
        owned_devices = [
            d
            for d in self.devices.values()
            if d["account_id"] == key and key in original_ids
        ]
        allowed_by_action = {
            "no_action": not owned_devices,
            "cascade": True,
            "set_null": True,
            "set_default": not owned_devices or 1 in original_ids,
        }
        if key == 1 or not allowed_by_action.get(fk_action):
            return False
        del self.accounts[key]
        self.deleted_accounts |= {key} & original_ids
        for device in owned_devices:
            device["account_id"] = 1 if fk_action == "set_default" else None
            if fk_action == "cascade":
                self.deleted_devices.append(
                    self.devices.pop(device["device_id"])["device_id"]
                )
        return True

    def _allowed(self, row: dict) -> bool:
        written_columns = DEVICE_COLUMNS if row["op"] == "insert" else row["assigned"]
        if {"device_id", "email", "chip_id", "device_type", "powered_by"} & set(
            row["assigned"]
        ):
            return False
        account_id = row["account_id"] if "account_id" in written_columns else None
        return is_valid(row, written_columns) and (
            account_id is None or account_id in self.accounts
        )

    def _fits(self, statements: list[dict], chip_counts: Counter) -> bool:
        """Check a transaction for unique key conflicts. Update ``chip_counts`` only on success."""
        keys = {row["device_id"] for row in statements} & self.devices.keys()
        chip_by_device = {key: self.devices[key]["chip_id"] for key in keys}
        chip_deltas = Counter()
        for row in statements:
            key, chip_id = row["device_id"], row["chip_id"]
            if row["op"] == "insert":
                if key in chip_by_device or chip_counts[chip_id] + chip_deltas[chip_id]:
                    return False
                chip_by_device[key] = chip_id
                chip_deltas[chip_id] += 1
            elif row["op"] == "delete" and key in chip_by_device:
                chip_deltas[chip_by_device.pop(key)] -= 1
        chip_counts.update(chip_deltas)
        return True

    def _run_transactions(self, transactions: list[list[dict]]) -> None:
        transactions = [
            [dict(row) for row in statements] for statements in transactions
        ]
        for row in deduplicate_and_sort(
            [row for statements in transactions for row in statements]
        ):
            if row["op"] == "insert" and row["device_id"] is None:
                row["device_id"] = self.last_device = self.last_device + 1
        chip_counts = Counter(self._chips())
        for statements in transactions:
            if not all(map(self._allowed, statements)) or not self._fits(
                statements, chip_counts
            ):
                continue
            for row in statements:
                if run_statement(self.devices, row):
                    self.applied.add(("device_change", row["seq"]))
                    if row["op"] == "insert":
                        self._add(row["device_id"], row)
                    elif row["op"] == "delete":
                        self.deleted_devices.append(row["device_id"])

    def _import(self, batches: list[tuple[int, list[dict]]]) -> None:
        chip_ids = self._chips()
        for _, lines in batches:
            if is_valid_batch(
                lines, [*VALIDATED_COLUMNS, "description"], chip_ids, self.accounts
            ):
                for line in lines:
                    self._add(self.last_device + 1, line)
                    chip_ids.add(line["chip_id"])
                    self.applied.add(("device_import", line["line_id"]))

    def _admit(self, requests: list[dict]) -> None:
        chip_ids = self._chips()
        accounts_by_email = index_by_key(self.accounts.values(), "email")
        device_counts = Counter(
            device["account_id"] for device in self.devices.values()
        )
        for row in requests:
            if (
                not is_valid(row, ["email", *VALIDATED_COLUMNS])
                or row["chip_id"] in chip_ids
            ):
                continue
            chip_ids.add(row["chip_id"])
            if row["email"] not in accounts_by_email:
                key = self.last_account = self.last_account + 1
                new_account = {
                    "account_id": key,
                    "email": row["email"],
                    **dict.fromkeys(LIMITS, 5),
                }
                self.accounts[key] = accounts_by_email[row["email"]] = new_account
            account = accounts_by_email[row["email"]]
            if device_counts[account["account_id"]] < (account["devices_limit"] or 0):
                device_counts[account["account_id"]] += 1
                device = row | {"description": "", "account_id": account["account_id"]}
                self._add(self.last_device + 1, device)
                self.applied.add(("device_request", row["seq"]))
