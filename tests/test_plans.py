"""Physical-plan checks for the hot jobs: shuffles, pruning and parse counts."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from lodestage.plans import record_jobs, ride_jobs, text_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def test_word_count_has_one_exchange_and_partial_aggregation(spark, sf_small):
    plan = plan_text(text_jobs.word_count(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_top_words_is_a_top_k_not_a_sort(spark, sf_small):
    plan = plan_text(text_jobs.top_words(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_ride_fields_parse_each_payload_once(spark, sf_small):
    plan = plan_text(ride_jobs.json_extract(spark, sf_small))
    assert plan.count("parseJson(") == 1
    assert "ReadSchema: struct<msg_id:string,data:binary>" in plan
    assert not any(p in plan for p in PYTHON_NODES)


@pytest.mark.parametrize("job", [text_jobs.line_stats_per_file, text_jobs.word_count_per_file,
                                 record_jobs.decode_rejects, ride_jobs.count_per_element])
def test_core_jobs_stay_in_the_jvm(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    assert not any(p in plan for p in PYTHON_NODES)


def test_file_frequency_aggregates_partially_before_each_shuffle(spark, sf_small):
    plan = plan_text(text_jobs.word_file_frequency(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan and "partial_sum" in plan


def test_numbered_lines_broadcast_the_split_offsets(spark):
    import os

    from lodestage.session import fresh_dir
    from lodestage.sources.textfiles import read_numbered_lines
    root = fresh_dir(spark, "plan-lines")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/a.txt", "w") as h:
        h.write("x\ny\n")
    plan = plan_text(read_numbered_lines(spark, f"{root}/*.txt", root))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_sketches_merge_in_two_levels(spark, sf_small):
    plan = plan_text(text_jobs.approx_distinct_words(spark, sf_small))
    assert "spark_partition_id" in plan.lower() or "SparkPartitionID" in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + \
        plan.count("SortAggregate") >= 4


def test_messages_are_not_searched_for_absent_elements(spark, sf_small):
    from lodestage.plans import ride_jobs
    plan = ride_jobs.json_extract(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and "$[" not in plan
