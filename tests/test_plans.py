"""Physical plans: built-in expressions only, bounded top-k, pruned scans, lazy operators."""

import os
import re

from tagpulse.plans import catalog

LAZY = ["tag_month_stats", "tag_month_shares", "top_tag_month_shares", "tag_shares",
        "first_answer_time_by_tag", "answers_by_tag_user", "top_answerers_by_tag", "ingest_questions"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_anywhere(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in LAZY + ["first_answer_time_percentiles", "approx_answerers_by_tag", "dump_tag_month_stats"]:
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_building_operators_runs_no_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    for name in LAZY:
        getattr(catalog, name)(spark, folder)
    assert set(tracker.getJobIdsForGroup()) == before


def test_top_k_limits_rows_before_the_shuffle(spark, data_root):
    df = catalog.top_answerers_by_tag(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = catalog.tag_month_stats(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "title" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_monthly_series_read_the_questions_twice_at_most(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans leave out parts that have not run
    try:
        for name in ["tag_month_stats_filled", "tag_month_shares", "top_tag_month_stats", "top_tag_month_shares", "tag_shares", "tag_yearly_growth"]:
            plan = getattr(catalog, name)(spark, folder)._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            scans = set(re.findall(r"^\((\d+)\) Scan parquet", plan, re.M))
            assert 1 <= len(scans) <= 2, name
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_top_users_are_ranked_without_a_global_sort(spark, data_root):
    for name in ["top_answerers_by_tag", "top_experts_by_tag"]:
        assert "rangepartitioning" not in _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))), name
