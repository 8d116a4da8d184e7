"""Physical plan checks: one bucket shuffle for trip numbering, no Python in the main queries."""

import os

import pytest
from cabtrace.plans import endpoints, segments, trips
from cabtrace.sources.segments import load_segments, valid_segments


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_trip_numbering_shuffles_its_input_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    plan = _final_plan(segments.trip_sessions(spark, root))
    bucket_exchanges = [
        line for line in plan.split("\n") if "Exchange hashpartitioning(taxi_id" in line and "_bucket" in line
    ]
    fresh = [line for line in bucket_exchanges if "Reused" not in line]
    assert len(fresh) == 1, plan
    assert plan.count("FileScan parquet") == 1, plan


@pytest.mark.parametrize(
    "query",
    [trips.daily_airport_revenue, trips.daily_airport_revenue_spec, trips.fence_revenue, segments.gps_gaps,
     segments.cell_speed_map, endpoints.trip_duration_histogram],
)
def test_no_python_evaluation(spark, data_root, query):
    plan = _final_plan(query(spark, os.path.join(data_root, "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_parsing_is_short_enough_to_be_compiled(spark, data_root):
    """The JVM only interprets methods of more than 8,000 bytes, which makes parsing three times slower."""
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "segment_lines.parquet"))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for parsed in (valid_segments(lines), load_segments(lines)):
        stages = debug.codegenStringSeq(parsed._jdf.queryExecution().executedPlan())
        assert stages.size() and all(stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size()))


def test_vacant_runs_parse_each_line_once(spark, data_root):
    plan = _final_plan(segments.vacant_runs_between_rides(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan parquet") == 1, plan


def test_repair_keeps_the_shuffle_of_its_first_step(spark, data_root):
    plan = _final_plan(segments.repair_gps_spikes(spark, os.path.join(data_root, "sf0.01")))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(taxi_id" in line and "_bucket" in line]
    # One for the rows, and a narrow one for the first row of each hour.
    assert len([line for line in shuffles if "Reused" not in line]) == 2, plan
