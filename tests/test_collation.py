"""Tests for keys that ignore case and trailing spaces. All emails are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.collation import Collation
from tablewarden.smarthome import JOBS
from tablewarden.sources.store import Store
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    get_physical_plan,
    stop_at_commit,
    values,
    write_inputs,
)


@pytest.mark.parametrize("name", [None, "UTF8_LCASE_RTRIM", "UNICODE_CI_RTRIM"])
def test_salts_all_variants_of_skewed_key(spark, no_broadcast, fixed_partitions, name):
    rng = random.Random(1)

    def random_variant(text: str) -> str:
        return "".join(rng.choice([c, c.upper()]) for c in text) + " " * rng.randrange(
            3
        )

    owners = [0 if rng.random() < 0.5 else rng.randrange(1, 300) for _ in range(3000)]
    requests = [
        (seq, random_variant(f"почта'{owner}@example.ru"))
        for seq, owner in enumerate(owners)
    ]
    unmatched_rows = [(-1, None), (-2, " почта'0@example.ru")]
    df = create_df(spark, "seq bigint, email string", requests + unmatched_rows)
    lookup_rows = [
        (random_variant(f"почта'{owner}@example.ru"), owner) for owner in range(200)
    ]
    lookup_df = create_df(spark, "email string, owner int", lookup_rows)
    collation = Collation(name)

    joined_df = collation.lookup(df, lookup_df, "email")
    expected = [
        (*row, owner if owner < 200 else None) for row, owner in zip(requests, owners)
    ]
    assert_same_rows(joined_df.filter("seq >= 0 OR owner IS NOT NULL"), expected)
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        "_salt" in get_physical_plan(joined_df)
        and max(partition_sizes) < len(requests) / 4
    )

    screened_df = collation.reject_duplicates(
        df.filter("seq >= 0"), "email", "seq", lookup_df
    )
    first_requests = [
        requests[owners.index(owner)] for owner in set(owners) if owner >= 200
    ]
    assert_same_rows(
        screened_df.filter("reason IS NULL").select("seq", "email"), first_requests
    )


def test_migration_is_atomic_and_broader_collation_merges_more_accounts(
    spark, out_dir, tmp_path
):
    emails = {5: "Rene.ru", 3: "RENE.RU  ", 2: "René.ru", 8: " rene.ru"}
    child_rows = [{"account_id": key} for key in (5, 5, 3, 8, 99, None)]
    input_dir = write_inputs(
        tmp_path / "in",
        account=[{"account_id": key, "email": email} for key, email in emails.items()],
        **dict.fromkeys(
            ("device", "account_user", "device_group", "plus_upgrade"), child_rows
        ),
        device_request=[{"seq": 1, "email": "reNE.ru "}, {"seq": 2, "email": "New.ru"}]
        * 2,
    )
    with stop_at_commit(2):
        JOBS["email_collation_migration"](spark, input_dir, out_dir)
    assert Store(spark, out_dir).version == 1
    email_groups_df = JOBS["email_collation_migration"](spark, input_dir, out_dir)
    unmerged = [
        ("René.ru", 2, 1, 0, 0),
        (" rene.ru", 8, 1, 4, 0),
        ("New.ru", None, 0, 0, 1),
    ]
    assert_same_rows(email_groups_df, [("RENE.RU  ", 3, 2, 12, 1), *unmerged])
    store = Store(spark, out_dir)
    assert collect_as_dict(store.read("request_accounts"), "seq", "account_id") == {
        1: 3,
        2: None,
    }
    for child_table in ("device", "account_user", "device_group", "plus_upgrade"):
        assert values(store.read(child_table), "account_id") == [None, 3, 3, 3, 8, 99]

    JOBS["email_collation_migration"](
        spark, input_dir, out_dir, collation="UNICODE_CI_AI_RTRIM"
    )
    store = Store(spark, out_dir)
    assert collect_as_dict(store.read("merged_accounts"), "account_id", "kept_id") == {
        3: 2,
        5: 2,
    }
    assert values(store.read("account"), "email") == [" rene.ru", "René.ru"]
