"""Physical-plan checks: pushdown, pruning, no Python in the hot path, no single-partition shuffles."""

import os

import pytest
from chart_tables import make_tables, spec
from pyspark.sql import functions as F

from tilecast.plans import pipeline
from tilecast.plans import queries as q
from tilecast.plans.pipeline import ChartPipeline


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_color_rows_plan_is_jvm_only_and_distributed(spark, base):
    plan = _plan(q.color_rows(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_single_chart_filter_reaches_the_scan(spark, base):
    plan = _plan(q.render_one_chart(spark, base))
    assert "PushedFilters: [IsNotNull(chart_id), EqualTo(chart_id,8999999999990099)]" in plan


def test_scan_reads_only_needed_columns(spark, base):
    plan = _plan(q.ingest_chart_rows(spark, base))
    assert "ReadSchema: struct<chart_id:bigint,id:bigint,value:string,url:string,batch_id:bigint,loaded_at:timestamp>" in plan
    assert "detail" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_value_ranking_has_no_chart_wide_window(spark, base):
    from tilecast.operators.encode import ranked_values, value_stats
    from tilecast.sources.tables import ChartTables

    p = ChartPipeline(ChartTables.load(spark, base))
    ranked = ranked_values(value_stats(p.clean), "frequent")
    plan = _plan(ranked)
    assert "Window [row_number()" not in plan and "dense_rank" not in plan
    assert "Window [" not in plan or "_part" in plan.split("Window [", 1)[1].split("\n")[0]
    assert ranked.where(F.col("rank") < 1).count() == 0


def test_per_chart_limits_run_before_the_shuffle(spark, base):
    plan = _plan(q.sampled_preview_rows(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(q.approx_distinct_values(spark, base))
    assert plan.count("theta_sketch_agg") >= 2 and "partial_theta_sketch_agg" in plan


def test_rows_are_not_the_broadcast_side(spark, base):
    plan = _plan(q.color_rows(spark, base))
    if "BroadcastHashJoin" in plan:
        line = [l for l in plan.split("\n") if "BroadcastHashJoin" in l][0]
        assert "BuildRight" in line


def test_legend_colors_meet_only_on_their_chart(spark, base):
    joins = [l for l in _plan(q.palette_contrast_report(spark, base)).split("\n") if "distance" in l or "Join [" in l]
    assert any("Join [chart_id" in l for l in joins) and not any("Join [first" in l for l in joins)


def test_id_reports_count_each_position_once(spark, base):
    assert "LeftAnti" not in _plan(q.id_gaps(spark, base))
    assert "Expand" not in _plan(q.validate_rows(spark, base))
    assert "Expand" not in _plan(q.batch_load_report(spark, base)) and "distinct" not in _plan(q.batch_load_report(spark, base))


def test_documents_are_written_apart_from_their_parts(spark, base):
    for job in (q.render_charts, q.render_one_chart, q.incremental_render):
        first = _plan(job(spark, base)).split("\n")[1]
        assert "Exchange hashpartitioning(xxhash64(chart_id" in first and "REPARTITION_BY_NUM" in first


def test_tasks_that_hold_huge_documents_are_few_and_even(spark, monkeypatch):
    n_rows = {1: 80, 2: 50, 3: 40, 4: 30, 5: 10, 6: 1}
    rows = [(c, i, "a", None) for c, n in n_rows.items() for i in range(1, n + 1)]
    tables = make_tables(spark, rows, [spec(c) for c in range(1, 8)])
    want = {r.chart_id: r.html for r in ChartPipeline(tables).documents().collect()}
    for name, value in {"HUGE_DOCUMENT": 10 * pipeline.CELL_BYTES, "HUGE_CORES": 1 << 20, "HUGE_TASK_BYTES": 10_000}.items():
        monkeypatch.setattr(pipeline, name, value)
    documents = ChartPipeline(tables).documents()
    assert _plan(documents).count("REPARTITION_BY_NUM") == 2  # the other documents are joined in a stage before
    got = documents.withColumn("task", F.spark_partition_id()).collect()
    assert {r.chart_id: r.html for r in got} == want and len(got) == 7
    tasks = {r.chart_id: r.task for r in got}
    assert [tasks.pop(c) for c in range(1, 6)] == [0, 1, 2, 2, 1] and min(tasks.values()) > 2


def test_slots_of_shared_colors_are_not_broadcast(spark, base):
    assert "SortMergeJoin [turn" in _plan(q.shared_value_colors(spark, base))
