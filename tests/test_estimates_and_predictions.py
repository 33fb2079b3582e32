"""Tests for the error bounds of approximate jobs and model accuracy on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tablewarden.operators.learning import add_out_of_fold_scores
from tablewarden.smarthome import estimates, predictions
from tablewarden.sources.store import Store
from tests.support import create_df, load_inputs, collect_as_dict, values, write_inputs


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    inputs = load_inputs(data_dir)
    rows = estimates.approx_key_cardinality(spark, data_dir).collect()
    assert len(rows) == 5
    for table, column, non_null_count, estimate in rows:
        non_null_values = [
            row[column] for row in inputs[table] if row[column] is not None
        ]
        assert non_null_count == len(non_null_values)
        assert abs(estimate - len(set(non_null_values))) <= 0.05 * len(
            set(non_null_values)
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    inputs = load_inputs(data_dir)
    groups = defaultdict(list)
    device_counts = Counter(row["account_id"] for row in inputs["device"])
    for account in inputs["account"]:
        groups[account["devices_limit"]].append(device_counts[account["account_id"]])
    rows = estimates.approx_device_count_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for limit, pct, group_size, estimate in rows:
        ranks = [
            n for n, count in enumerate(sorted(groups[limit]), 1) if count == estimate
        ]
        assert group_size == len(groups[limit])
        assert (
            min(abs(rank - group_size * pct / 100) for rank in ranks)
            <= 0.005 * group_size + 1
        )


def test_chip_filter_is_compact_and_has_no_false_negatives(spark, data_dir, out_dir):
    inputs = load_inputs(data_dir)
    stored = {row["chip_id"] for row in inputs["device"]}
    requested = {row["chip_id"] for row in inputs["device_request"]} - {None}
    screened_df = estimates.approx_known_chip_screen(spark, data_dir, out_dir)
    flags = collect_as_dict(screened_df, "chip_id", "maybe_stored")
    assert flags.keys() == requested
    assert all(flags[chip] for chip in requested & stored)
    assert (
        sum(flags[chip] for chip in requested - stored)
        <= 0.005 * len(requested - stored) + 2
    )
    size_bytes = sum(
        path.stat().st_size for path in Path(out_dir, "tables").rglob("*.parquet")
    )
    assert size_bytes <= 4 * len(stored) + 10_000


def test_reuses_saved_filter_and_model_for_batch_without_devices(
    spark, odd_dir, out_dir, tmp_path
):
    estimates.approx_known_chip_screen(spark, odd_dir, out_dir)
    expected = collect_as_dict(
        predictions.device_type_model(spark, odd_dir, out_dir), "line_id", "confidence"
    )
    lines = [
        row | {"device_type": None} for row in load_inputs(odd_dir)["device_import"]
    ]
    requests = [{"seq": 1, "chip_id": "C3"}]
    next_batch_dir = write_inputs(
        tmp_path / "later", device_request=requests, device_import=lines
    )

    screened_df = estimates.approx_known_chip_screen(
        spark, next_batch_dir, out_dir, rebuild=False
    )
    assert collect_as_dict(screened_df, "chip_id", "maybe_stored") == {"C3": True}
    predictions_df = predictions.device_type_model(
        spark, next_batch_dir, out_dir, retrain=False
    )
    assert collect_as_dict(predictions_df, "line_id", "confidence") == pytest.approx(
        expected
    )


def test_models_score_every_import_line_and_account(spark, data_dir):
    inputs = load_inputs(data_dir)
    lines = predictions.device_type_model(spark, data_dir).collect()
    line_ids = sorted(row["line_id"] for row in inputs["device_import"])
    assert sorted(row.line_id for row in lines) == line_ids
    assert all(
        row.suggested_type in (1, 2, 3) and 0 <= row.confidence <= 1 for row in lines
    )
    assert all(row.needs_type == (row.declared_type not in (1, 2, 3)) for row in lines)

    scores_df = predictions.upgrade_propensity_model(spark, data_dir)
    upgraded_ids = {row["account_id"] for row in inputs["plus_upgrade"]}
    labels = {
        row["account_id"]: row["account_id"] in upgraded_ids
        for row in inputs["account"]
    }
    assert collect_as_dict(scores_df, "account_id", "upgraded") == labels
    assert all(0 <= score <= 1 for score in values(scores_df, "score"))


def test_device_type_model_beats_majority_class_baseline(spark, sample_dir, out_dir):
    predictions_df = predictions.device_type_model(spark, sample_dir, out_dir)
    lines = predictions_df.filter("NOT needs_type").collect()
    accuracy = sum(row.suggested_type == row.declared_type for row in lines) / len(
        lines
    )
    assert (
        accuracy
        > max(Counter(row.declared_type for row in lines).values()) / len(lines) + 0.3
    )
    assert values(Store(spark, out_dir).read("model_quality"), "value") == [
        pytest.approx(accuracy)
    ]


def test_upgrade_propensity_auc_exceeds_threshold(spark, sample_dir, out_dir):
    df = predictions.upgrade_propensity_model(spark, sample_dir, out_dir)
    positives, negatives = (
        values(df.filter(cond), "score") for cond in ("upgraded", "NOT upgraded")
    )
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    auc = u_statistic / len(positives) / len(negatives)
    assert auc > 0.7
    reported_auc = values(Store(spark, out_dir).read("model_quality"), "value")
    assert reported_auc == [pytest.approx(auc, abs=0.005)]


def test_out_of_fold_scores_have_no_label_leakage(spark):
    def score_first_row(label: bool) -> float:
        rows = [(0, 3.0, label)] + [
            (n, float(n % 7), n % 7 > n % 5) for n in range(1, 60)
        ]
        df = create_df(spark, "id bigint, x double, y boolean", rows)
        return collect_as_dict(
            add_out_of_fold_scores(df, "id", ["x"], "y", 3), "id", "score"
        )[0]

    assert score_first_row(True) == pytest.approx(score_first_row(False), abs=1e-9)
