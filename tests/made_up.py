"""Small edge-case inputs for tests. All rows, emails and phone numbers are synthetic.

Values are sampled from short lists to produce key collisions, dependent statements and overlapping
rules. The first entry of each id list is a hot key, sampled about a third of the time.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Device",
    "Device",
    "device",
    "Device ",
    "",
    None,
    "alice",
    "лампа",
    "🏠" * 20,
    "a\n'b",
]
DESCRIPTIONS = ["", None, "Broken", "broken", "hall", "é" * 100]
EDGE_CASE_CHIPS = [None, "", "lower", "STRAßE", "ЧИП", "чип", "C0 ", "Z" * 16, "Z" * 17]
EDGE_CASE_EMAILS = [
    None,
    "",
    "U1@example.ru",
    "u1@example.ru ",
    "x@example.RU",
    "y" * 98 + ".ru",
]
EMAIL_SUFFIXES = [".com", ".ru", ".com", ".ru", ".org"]
DAYS = [None, date(2024, 2, 29), date(2025, 3, 31), date(2025, 4, 1), date(2025, 4, 2)]
DEVICE_COLUMNS = [
    "chip_id",
    "device_type",
    "powered_by",
    "device_id",
    "email",
    "Device_Name",
]
ACTIONS = ["no_action", "cascade", "set_null", "set_default", None, "CASCADE"]


class _RandomDataGenerator(random.Random):
    def hot(self, values: Sequence):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, edge_cases: Sequence, probability: float = 0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def some(self, values: Sequence, probability: float) -> list:
        return [value for value in values if self.random() < probability]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.some(rows, 0.1) + rows[:1] * 5
        return self.sample(rows, len(rows))

    def places(self, count: int) -> list[int]:
        """Return sorted sequence numbers with gaps. They may overlap other feeds or exceed int32."""
        seqs = sorted(self.sample(range(-5, 900), count))
        return [seq if seq < 700 else seq + 2**45 for seq in seqs]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Return all tables and feeds. Even seeds have no default account."""
    rng = _RandomDataGenerator(seed)
    account_ids = [1 if seed % 2 else 2, *rng.sample(range(3, 60), 22), 2**33]
    device_ids = [*rng.sample(range(1, 150), 59), 2**34 + 1]
    emails = [
        f"u{n}@example{EMAIL_SUFFIXES[n % 5]}" for n in range(20)
    ] + EDGE_CASE_EMAILS[1:5]
    chip_ids = [f"C{n}" for n in range(57)] + ["c0", "ЧИП", "C1 "]
    account_id_pool = [*account_ids, None, 2**33 + 1, 70, 71]
    device_id_pool = [*device_ids, None, *range(200, 230)]
    user_id_pool = [*range(1, 26), None, 99]
    limits = [None, 0, 2, 5, 5, 10, 255]

    def make_device_fields() -> dict:
        chip_id = rng.mostly(f"C{rng.randrange(40, 400)}", ["0" * 12], 0.15)
        return {
            "chip_id": rng.mostly(chip_id, EDGE_CASE_CHIPS),
            "device_name": rng.mostly(rng.choice(NAMES), ["n" * 21], 0.04),
            "description": rng.mostly(rng.choice(DESCRIPTIONS), ["d" * 101], 0.03),
            "device_type": rng.mostly(
                rng.choice([1, 2, 3]), [None, 0, 4, -1, 256, 70000]
            ),
            "powered_by": rng.choice([True, False, False, None]),
            "account_id": rng.hot(account_id_pool),
        }

    def make_import_line(line_id: int) -> dict:
        optional_columns = [
            "device_id",
            "device_name",
            "description",
            "powered_by",
            "account_id",
        ]
        omitted = rng.some(optional_columns, 0.3)
        return {
            **make_device_fields(),
            "line_id": line_id,
            "batch_id": rng.mostly(rng.randrange(120), [2**40], 0.1),
            "device_id": rng.choice(device_id_pool + list(range(300, 400))),
            "omitted": omitted + rng.some(["colour", *omitted], 0.1),
            **dict.fromkeys(omitted),
        }

    def make_device_request(seq: int) -> dict:
        new_emails = [f"new{n}@example{EMAIL_SUFFIXES[n % 5]}" for n in range(6)]
        email = rng.hot([emails[seed % 3], *emails, *new_emails, *new_emails[:1] * 3])
        sent_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(72))
        edge_case_timestamps = [
            None,
            datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
        ]
        return {
            **make_device_fields(),
            "seq": seq,
            "sent_at": rng.mostly(sent_at, edge_case_timestamps),
            "email": rng.mostly(email, EDGE_CASE_EMAILS),
        }

    def make_account_change(seq: int) -> dict:
        op = rng.choices(["insert", "update", "delete"], [4, 13, 2])[0]
        candidate_ids = [*account_id_pool, 1, *range(72, 84)]
        assigned = rng.some(["users_count_limit", "devices_limit"], 0.55)
        assigned += rng.some(["account_id"], 0.3) + rng.some(
            ["email", "create_date"], 0.1
        )
        email = f"u{rng.randrange(15, 60)}@example{rng.choice(EMAIL_SUFFIXES)}"
        return {
            "seq": seq,
            "op": op,
            "account_id": (
                rng.hot(candidate_ids) if op == "update" else rng.choice(candidate_ids)
            ),
            "assigned": assigned if op == "update" else [],
            "new_account_id": rng.choice(candidate_ids + list(range(84, 110))),
            "email": rng.mostly(email, EDGE_CASE_EMAILS, 0.15),
            "users_count_limit": rng.mostly(rng.choice(limits), [-1, 256, 40000]),
            "devices_limit": rng.mostly(
                rng.choice(limits + [25, 30]), [-1, 256, 40000]
            ),
            "create_date": rng.choice(DAYS),
            "fk_action": rng.choice(ACTIONS) if op == "delete" else None,
        }

    def make_device_change(index: int, seq: int) -> dict:
        op = rng.choices(
            ["insert", "update", "delete", "commit", "rollback"], [5, 9, 3, 7, 1]
        )[0]
        assigned = rng.some(["device_name"], 0.7) + rng.some(
            ["description", "account_id"], 0.3
        )
        use_new_id = op == "insert" and rng.random() < 0.6
        return {
            **make_device_fields(),
            "seq": seq,
            "txn_id": index // 4 + rng.randrange(3),
            "op": op,
            "device_id": (
                rng.choice(device_id_pool[-30:])
                if use_new_id
                else rng.hot(device_id_pool)
            ),
            "assigned": (
                assigned + rng.some(DEVICE_COLUMNS, 0.04) if op == "update" else []
            ),
        }

    def make_junction_rows(count: int, **pools: Sequence) -> list[dict]:
        return [
            {name: rng.hot(pool) for name, pool in pools.items()} for _ in range(count)
        ]

    return {
        "account": [
            {
                "account_id": account_id,
                "email": email,
                "users_count_limit": rng.choice(limits),
                "devices_limit": rng.choice(limits),
                "last_login_date": date(2025, 1, 1),
                "create_date": rng.choice(DAYS),
                "creator_id": rng.mostly(rng.randrange(1, 26), [99], 0.15),
            }
            for account_id, email in zip(account_ids, emails, strict=True)
        ],
        "device": [
            {
                **make_device_fields(),
                "device_id": device_id,
                "chip_id": chip_id,
                "device_type": rng.mostly(rng.choice([1, 2, 3]), [0, 255]),
            }
            for device_id, chip_id in zip(device_ids, chip_ids, strict=True)
        ],
        "app_user": [
            {
                "user_id": n,
                "phone_number": f"555-01{n:02}",
                "first_name": "A",
                "surname": "",
            }
            for n in range(1, 26)
        ],
        "account_user": make_junction_rows(
            55, user_id=user_id_pool, account_id=account_id_pool
        ),
        "favourite": make_junction_rows(
            70, user_id=user_id_pool, device_id=device_id_pool[:64]
        ),
        "device_group": [
            {
                "group_id": group_id,
                "email": rng.choice([*emails[:3], None]),
                "group_name": rng.choice(["hall", "Hall", None]),
                "account_id": rng.hot(account_id_pool),
                "priority": rng.choice([None, 1]),
            }
            for group_id in range(1, 21)
        ],
        "group_device": make_junction_rows(
            50, group_id=[*range(1, 23), None], device_id=device_id_pool[:64]
        ),
        "plus_upgrade": rng.redelivered(
            [
                {
                    "account_id": rng.hot(account_id_pool),
                    "create_date": rng.choice(DAYS),
                    "price": rng.choice(
                        [None, Decimal("0"), Decimal("999999999999999.9999")]
                    ),
                    "expiration_date": rng.choice(DAYS),
                    "new_users_count_limit": rng.choice(limits),
                }
                for _ in range(25)
            ]
        ),
        "device_import": rng.sample(
            [make_import_line(line_id) for line_id in rng.places(220)], 220
        ),
        "device_request": rng.redelivered(
            [make_device_request(seq) for seq in rng.places(260)]
        ),
        "account_change": rng.redelivered(
            [make_account_change(seq) for seq in rng.places(200)]
        ),
        "device_change": rng.redelivered(
            [
                make_device_change(*indexed_seq)
                for indexed_seq in enumerate(rng.places(400))
            ]
        ),
        "write_sender": [
            {
                "seq": seq,
                "user_id": rng.hot(user_id_pool[::-1]),
                "login_date": rng.choice(DAYS),
            }
            for seq in rng.places(600)
        ],
    }
