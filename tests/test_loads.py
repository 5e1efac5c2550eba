"""Text rules, and loads that are stopped, run again or left without rows. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import json_value, strip_space
from dimstack.operators.events import within_after
from dimstack.operators.fold import completed, fold_periods
from dimstack.operators.quality import domain_violations
from dimstack.plans import app_events, users
from dimstack.plans.ingest import DOMAINS
from dimstack.sources.warehouse import overwrite_partition
from tests.conftest import raw_frame


@pytest.mark.parametrize("text, want", [
    ('{"a": "1"}', {"a": "1"}), (' {"a": "1"} \n', {"a": "1"}), ("{'a': '1'}", None), ('{"a": "1"} more', None),
    ('{"a": "1"}, {"a": "2"}', None), ("", None), (None, None), ('{"a": ', None)])
def test_only_text_that_is_one_json_value_counts(spark, text, want):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(json_value("t", "map<string,string>")).first()[0] == want


def test_white_space_of_all_kinds_is_cut_off(spark):
    assert spark.createDataFrame([("\t Ann  Lee\r\n",)], "t string").select(strip_space("t")).first()[0] == "Ann  Lee"


def test_a_final_newline_is_outside_the_country_domain(spark):
    pattern = next(d[3] for d in DOMAINS if d[1] == "country")
    rows = spark.createDataFrame([("US",), ("US\n",)], "country string")
    assert [r["value"] for r in domain_violations(rows, "country", None, pattern, False).collect()] == ["US\n"]


def test_each_left_row_comes_back_once(spark):
    at = dt.datetime(2023, 1, 1, 12)
    left = spark.createDataFrame([(1, at)], "u long, t timestamp_ntz")
    right = spark.createDataFrame([(1, at + dt.timedelta(seconds=s)) for s in (0, 30, 60, 300)], "u long, t timestamp_ntz")
    assert within_after(left, right, "u", "t", "t", 60).count() == 1


def test_a_rerun_that_stops_is_resumed_to_its_end(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("p", T.IntegerType())])

    def load(rows, **how):
        return fold_periods(spark, f"{scratch}/t", schema, "p", [1, 2, 3, 4],
                            lambda prev, p: spark.range(rows).select(F.col("id").alias("k"), F.lit(p).alias("p")),
                            ["k", "p"], "t", **how)

    assert load(3) == [1, 2, 3, 4]
    assert load(5, resume=False, stop_after=2) == [1, 2]
    assert completed(spark, f"{scratch}/t") == {"1", "2"}
    assert load(5) == [3, 4]
    counts = spark.read.parquet(*[f"{scratch}/t/p={p}" for p in (1, 2, 3, 4)]).count()
    assert counts == 20 and load(5) == []


def test_a_day_run_again_leaves_other_days_alone(spark, scratch):
    def event(i, day, evt="login", arrived=0):
        at = dt.datetime(2023, 3, day, 9)
        return {"log_id": i, "uid": i, "dev_id": 1, "evt": evt, "ts_client": at,
                "ts_server": at + dt.timedelta(minutes=1 + arrived), "host": "h", "url": "/"}

    raw = raw_frame(spark, "app_log", [event(1, 30), event(1, 30, arrived=5), event(2, 30, "odd"), event(3, 31),
                                       event(4, 31, "odd")])
    none = spark.createDataFrame([], users.ACTIVITY_SCHEMA)
    overwrite_partition(none, f"{scratch}/user_activity_cumulated", "snapshot_date", dt.date(2023, 3, 29))
    for day in (30, 31, 30):
        users.nightly_load(spark, raw, scratch, dt.date(2023, 3, day)).collect()
    tables = [f"{scratch}/fct_app_events", f"{scratch}/fct_app_events_quarantine"]
    assert [sorted(r["log_id"] for r in spark.read.parquet(t).collect()) for t in tables] == [[1, 3], [2, 4]]
    app_events.write_day(raw.where("evt = 'odd'"), scratch, dt.date(2023, 3, 30))
    assert [r["log_id"] for r in spark.read.schema("log_id long").parquet(tables[0]).collect()] == [3]


def test_reports_read_no_column_that_they_do_not_need(spark, sf_small):
    plan = app_events.daily_active_users(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "props" not in plan and "referrer" not in plan
    whole = app_events.app_facts(spark, sf_small).select("log_id", "user_id", "event_time")
    part = app_events.app_facts(spark, sf_small, "ts_server").select("log_id", "user_id", "event_time")
    assert whole.exceptAll(part).count() == part.exceptAll(whole).count() == 0
