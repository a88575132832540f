"""Test physical plan properties that results on small datasets cannot reveal."""

import re
import time

import pytest

from cardwarden.operators.keys import filter_by_batch_keys
from cardwarden.queries import evaluation, features, messages, reports, scoring
from cardwarden.runtime import new_scratch_path
from cardwarden.sources.datasets import read_dataset
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def plan(spark, data_dir):
    def get_query_plan(query):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return get_executed_plan(query(spark, data_dir))

    return get_query_plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (reports.lookup_transaction, "EqualTo(trans_num,"),
        (reports.preview_payments, "In(trans_num,"),
        (scoring.pending_scoring_frame, "IsNull(fraud_predict)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, query, pushed):
    assert pushed in plan(query).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "query",
    [messages.envelope_to_payments, features.stratified_split, features.standard_scale],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python|InArrow", plan(query))


def test_saved_forests_share_single_column_pruned_scan(plan):
    plan_text = plan(scoring.predict_with_saved_forests)
    assert (
        plan_text.count("FileScan") == plan_text.count("ArrowEvalPython") == 1
        and "street" not in plan_text
    )


def test_filtering_decoded_messages_does_not_reparse_json_or_stall_optimizer(plan):
    start = time.monotonic()
    filtered_plan = plan(messages.conflicting_redeliveries)
    assert time.monotonic() - start < 60
    assert filtered_plan.count("from_json") == plan(
        messages.envelope_to_payments
    ).count("from_json")


def test_filter_by_batch_keys_does_not_shuffle_existing_keys(spark, data_dir):
    existing_df, batch_df = (
        read_dataset(spark, data_dir, name)
        for name in ("payments", "payment_predictions")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = get_executed_plan(
            filter_by_batch_keys(existing_df, batch_df).select("trans_num")
        )
    assert (
        "hashpartitioning" not in plan_text
        and plan_text.count("ReadSchema: struct<trans_num:string>") == 2
    )


def test_curve_windows_are_partitioned_or_ordered_by_block(plan):
    window_specs = re.findall(
        r"Window \[.*\], \[(.*?)\], \[(.*?)\]", plan(evaluation.roc_pr_curve_points)
    )
    assert len(window_specs) == 2 and all(
        "_block" in partition_keys + sort_keys
        for partition_keys, sort_keys in window_specs
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and second_path.startswith(checkpoint_dir)
