"""Physical plans have the shapes the jobs rely on at scale."""

import inspect

import pytest

from tablekit.plans import baskets, characters, people, prose, purchases
from tests import oracle

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDTF", "EvalPython", "MapPartitions")
USER_CODE = {
    "person_job_label", "person_rdd_roundtrip", "body_volume", "prose_words_flat_map",
    "prose_frequent_words", "bank_subscription_model", "bank_subscription_scores", "bank_subscription_quality", "body_clusters", "character_jedi_classifier",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_small_side(spark):
    plan = _plan(people.person_job_lookup(spark, oracle.data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_top_words_avoid_a_full_sort(spark):
    plan = _plan(prose.corpus_top_words(spark, oracle.data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_file_limits_before_the_shuffle(spark):
    plan = _plan(prose.prose_top_words_per_file(spark, oracle.data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [purchases.purchase_amount_rank, purchases.purchase_product_row_number, people.person_sort_age_name])
def test_global_numbering_keeps_rows_distributed(spark, job):
    lines = _plan(job(spark, oracle.data_dir("sf0.01"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the table of one row per range partition is gathered.
            assert "_groupingexpression" in lines[i + 1], lines[i + 1]


def test_scans_read_only_needed_columns_and_push_filters(spark):
    folder = oracle.data_dir("sf0.01")
    window_plan = _plan(purchases.purchase_window_totals(spark, folder))
    assert "ReadSchema: struct<purchase_id:bigint,sold_at:string,product:string,amount:int>" in window_plan
    between_plan = _plan(people.person_age_between(spark, folder))
    assert "GreaterThanOrEqual(age,20)" in between_plan and "LessThanOrEqual(age,30)" in between_plan
