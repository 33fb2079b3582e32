"""Tests for single DML statements on tables, parent-child tables, joined views and fragments."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.operators import (
    materialized,
    mutations,
    referential,
    screening,
    transactions,
)
from tablewarden.operators.rules import RejectionLog
from tablewarden.operators.spec import ForeignKey
from tablewarden.smarthome import model
from tablewarden.smarthome.model import ACCOUNT, DEVICE, DEVICE_OWNER, REQUIRED_OWNER
from tablewarden.smarthome.quotas import admit_requests
from tests.support import assert_same_rows, create_df, collect_as_dict, values

VIEW = model.ACCOUNT_DEVICES


@pytest.fixture
def accounts(spark):
    # The emails are synthetic.
    rows = [
        (1, "ann@example.com", 5),
        (2, "bo@example.ru", 3),
        (3, "cy@example.org", None),
    ]
    return ACCOUNT.conform(
        create_df(spark, "account_id int, email string, devices_limit int", rows)
    )


@pytest.fixture
def devices(spark):
    rows = [
        (1, "AA", "radio", "", 1, False, 1),
        (2, "BB", "Device", None, 2, True, 2),
        (3, "CC", None, "hall", 1, None, 2),
        (4, "DD", "Device", "", 3, False, None),
        (5, "EE", "Device", "", 1, False, 9),
    ]
    return create_df(spark, DEVICE.schema, rows)


@pytest.fixture
def ids(spark):
    return lambda *keys: create_df(spark, "account_id bigint", [(key,) for key in keys])


def owners(devices):
    return collect_as_dict(devices, "device_id", "account_id")


class TestStatements:
    def test_insert_fills_defaults(self, spark, devices):
        batch_df = create_df(
            spark, "device_type int, chip_id string, device_id int", [(2, "FF", 6)]
        )
        result = mutations.insert(devices, batch_df, DEVICE)
        assert_same_rows(
            result.changes(), [(6, "FF", "Device", "", 2, False, 1, "insert")]
        )
        assert result.rows.count() == 6

    @pytest.mark.parametrize(
        "faulty", [(7, "ff", 1), (7, "FF", 1), (7, "AA", 1), (7, "G", 70000)]
    )
    def test_insert_is_rejected_if_any_row_is_invalid(self, spark, devices, faulty):
        rows = [(6, "FF", 1), faulty]
        batch_df = create_df(
            spark, "device_id int, chip_id string, device_type int", rows
        )
        with pytest.raises(StatementRejectedError):
            mutations.insert(devices, batch_df, DEVICE)

    def test_assignments_use_pre_update_values(self, devices):
        assignments = {
            "device_name": F.col("description"),
            "description": F.col("device_name"),
        }
        result = mutations.update(devices, F.col("device_name") == "radio", assignments)
        changes_df = result.select(["device_name", "description"]).changes()
        assert_same_rows(
            changes_df, [("radio", "", "update_before"), ("", "radio", "update_after")]
        )
        assert result.rows.exceptAll(devices).count() == 1

    def test_guard_rejects_assignment_even_if_no_row_matches(self, spark, devices):
        log = RejectionLog()
        guards = model.DEVICE_GUARDS["halves_view"]
        with log.attempt("rewire"):
            mutations.update(
                devices, F.lit(False), {"powered_by": False, "device_id": 1}, guards
            )
        assert_same_rows(log.rows(spark), [("rewire", "key", guards[0].message)])

    def test_update_rejects_unknown_column(self, devices):
        with pytest.raises(ValueError, match="colour"):
            mutations.update(devices, F.lit(True), {"colour": "red"})

    def test_update_from_sets_nulls_and_requires_ordering_for_duplicate_keys(
        self, spark, devices
    ):
        rows = [(1, "first", 1), (1, None, 2), (None, "nobody", 3)]
        source_df = create_df(
            spark, "device_id bigint, device_name string, seq int", rows
        )
        result = mutations.update_from(
            devices, source_df, "device_id", ["device_name"], "seq"
        )
        assert values(result.rows.filter("device_name IS NULL"), "device_id") == [1, 3]
        with pytest.raises(StatementRejectedError, match="ambiguous_source"):
            mutations.update_from(devices, source_df, "device_id", ["device_name"])

    def test_delete_keeps_rows_where_predicate_is_null(self, devices):
        result = mutations.delete(devices, F.col("device_name") != "radio")
        assert values(result.rows, "device_id") == [1, 3]
        assert values(result.deleted, "device_id") == [2, 4, 5]
        assert mutations.delete(devices).rows.isEmpty()

    def test_constraint_checks_are_deferred_to_end_of_batch(self, accounts, devices):
        tables = {"account": accounts, "device": devices}

        def make_owner_update(account_id):
            update_args = F.col("device_id") > 3, {"account_id": account_id}
            return lambda state: {
                "device": mutations.update(state["device"], *update_args).rows
            }

        steps = [make_owner_update(8), make_owner_update(3)]
        changed_tables = transactions.apply_batch(
            tables, steps, [DEVICE], [DEVICE_OWNER]
        )
        assert (
            owners(changed_tables.pop("device")) == {1: 1, 2: 2, 3: 2, 4: 3, 5: 3}
            and not changed_tables
        )
        with pytest.raises(StatementRejectedError, match="missing_parent"):
            transactions.apply_batch(tables, steps[::-1], links=[DEVICE_OWNER])

    def test_refreshed_counts_match_full_recompute(self, devices):
        group_cols = ("device_type", "device_name")
        assignments = {"device_type": 2, "device_name": ""}
        for result in (
            mutations.delete(devices, F.col("device_id").isin(1, 2, 5)),
            mutations.update(devices, F.col("device_id") > 2, assignments),
        ):
            counts_df = materialized.count_by_group(devices, *group_cols)
            refreshed_df = materialized.refresh_counts(counts_df, result, *group_cols)
            assert_same_rows(
                refreshed_df, materialized.count_by_group(result.rows, *group_cols)
            )


class TestReferentialActions:
    @pytest.mark.parametrize(
        ("action", "expected"),
        [
            ("cascade", {}),
            ("set_null", {2: None, 3: None}),
            ("set_default", {2: 1, 3: 1}),
        ],
    )
    def test_delete_affects_only_children_of_existing_parents(
        self, accounts, devices, ids, action, expected
    ):
        keys_df = ids(2, 2, 9, None)
        result = referential.delete_parents(
            accounts, devices, DEVICE_OWNER, keys_df, action
        )
        assert values(result.parents, "account_id") == [1, 3]
        assert owners(result.children) == {1: 1, 4: None, 5: 9, **expected}

    @pytest.mark.parametrize(
        ("action", "link", "reason"),
        [
            ("no_action", DEVICE_OWNER, "has_children"),
            ("set_null", REQUIRED_OWNER, "required_column"),
            ("set_default", replace(DEVICE_OWNER, default=3), "missing_default"),
        ],
    )
    def test_delete_is_rejected_only_if_a_child_is_affected(
        self, accounts, devices, ids, action, link, reason
    ):
        result = referential.delete_parents(accounts, devices, link, ids(3), action)
        assert values(result.parents, "account_id") == [1, 2]
        with pytest.raises(StatementRejectedError, match=reason) as exc_info:
            referential.delete_parents(accounts, devices, link, ids(2, 3), action)
        assert values(exc_info.value.rows, "device_id") == [2, 3]

    def test_keys_can_swap_in_one_statement(self, spark, accounts, devices):
        key_map_df = create_df(
            spark, "account_id bigint, new_key bigint", [(1, 2), (2, 1), (9, 7)]
        )
        result = referential.rekey_parents(
            accounts, devices, DEVICE_OWNER, key_map_df, "cascade"
        )
        assert (
            collect_as_dict(result.parents, "email", "account_id")["bo@example.ru"] == 1
        )
        assert owners(result.children) == {1: 2, 2: 1, 3: 1, 4: None, 5: 9}

    @pytest.mark.parametrize(
        ("moves", "action", "reason"),
        [
            ([(2, 3)], "cascade", "duplicate"),
            ([(2, None)], "cascade", "duplicate"),
            ([(2, 7), (2, 8)], "cascade", "duplicate"),
            ([(2, 7)], "no_action", "has_children"),
            ([(1, 7)], "set_default", "missing_default"),
        ],
    )
    def test_invalid_key_update_is_rejected(
        self, spark, accounts, devices, moves, action, reason
    ):
        key_map_df = create_df(spark, "account_id bigint, new_key bigint", moves)
        with pytest.raises(StatementRejectedError, match=reason):
            referential.rekey_parents(
                accounts, devices, DEVICE_OWNER, key_map_df, action
            )

    def test_integrity_check_raises_on_foreign_key_cycle(self, accounts):
        self_referencing_fk = ForeignKey(
            "account", "creator_id", "account", "account_id"
        )
        with pytest.raises(CycleError):
            referential.flag_integrity_violations(
                {"account": accounts}, [self_referencing_fk]
            )


class TestJoinedView:
    def test_writes_skip_devices_without_matching_account(self, accounts, devices):
        has_default_name = F.col("device_name") == "Device"
        result = VIEW.update(
            accounts, devices, has_default_name, {"device_name": F.col("email")}
        )
        assert values(result.rows.exceptAll(devices), "device_name") == [
            "bo@example.ru"
        ]
        assert values(VIEW.delete(accounts, devices).rows, "device_id") == [4, 5]

    def test_owner_guard_is_checked_before_parameter_guard(self, accounts, devices):
        with pytest.raises(StatementRejectedError, match="owner"):
            VIEW.update(accounts, devices, F.lit(True), {"chip_id": "X", "email": "x"})

    def test_quota_admits_requests_in_order_and_creates_each_account_once(
        self, spark, accounts, devices
    ):
        requesters = [
            "new",
            "bo@example.ru",
            "bo@example.ru",
            "cy@example.org",
            *["new"] * 5,
            "last",
        ]
        rows = [(seq, email, f"N{seq}", "x", 1) for seq, email in enumerate(requesters)]
        schema = "seq bigint, email string, chip_id string, device_name string, device_type int"
        last_keys = {"account": 20, "device": 30}
        today = date(2025, 5, 6)
        result = admit_requests(
            VIEW, accounts, devices, create_df(spark, schema, rows), last_keys, today
        )

        assert values(screening.rejected(result.verdicts), "seq") == [2, 3, 8]
        expected_accounts = [(21, "new"), (22, "last")]
        assert_same_rows(
            result.parents,
            [(*row, 5, 5, None, today, None) for row in expected_accounts],
        )
        assert owners(result.children) == {
            31: 21,
            32: 2,
            33: 21,
            34: 21,
            35: 21,
            36: 21,
            37: 22,
        }
        assert result.last_keys == {"account": 22, "device": 37}


class TestFragments:
    def test_rows_are_routed_by_email_suffix(self, accounts):
        routed_df = model.ACCOUNT_FRAGMENTS.route(accounts)
        expected = [(1, "com", None), (2, "ru", None), (3, None, "unrouted")]
        assert_same_rows(routed_df.select("account_id", "fragment", "reason"), expected)

    def test_routing_column_is_protected_without_a_declared_guard(self, accounts):
        unguarded_layout = replace(model.ACCOUNT_FRAGMENTS, guards=())
        with pytest.raises(StatementRejectedError, match="routing"):
            unguarded_layout.update({"ru": accounts}, F.lit(True), {"email": "x.com"})

    def test_device_missing_a_fragment_is_excluded_from_reads_and_writes(self, devices):
        layout = model.DEVICE_FRAGMENTS
        complete_fragments = layout.split(devices)
        fragments = {
            "info": complete_fragments["info"].filter("device_id < 5"),
            "parameters": complete_fragments["parameters"].filter("device_id > 1"),
        }
        expected_states = {
            1: "info_only",
            2: "whole",
            3: "whole",
            4: "whole",
            5: "parameters_only",
        }
        assert (
            collect_as_dict(layout.reconcile(fragments), "device_id", "state")
            == expected_states
        )

        duplicates_df = devices.withColumn("chip_id", F.concat("chip_id", F.lit("2")))
        duplicates_df = duplicates_df.withColumn("line_id", F.col("device_id"))
        validated_df = layout.screen_inserts(
            fragments, duplicates_df, DEVICE, "line_id"
        )
        assert values(validated_df, "reason") == ["device_id_unique"] * 5

        is_speaker = F.col("device_type") == 1
        updated_fragments = layout.update(
            fragments, is_speaker, {"description": F.col("chip_id")}
        )
        descriptions = collect_as_dict(
            updated_fragments.pop("info"), "device_id", "description"
        )
        assert (
            descriptions == {1: "", 2: None, 3: "CC", 4: ""} and not updated_fragments
        )
        remaining_fragments = layout.delete(fragments, F.lit(True))
        assert [values(df, "device_id") for df in remaining_fragments.values()] == [
            [1],
            [5],
        ]
