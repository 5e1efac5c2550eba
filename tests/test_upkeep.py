"""Deleted users and late events on tables that are already written. All rows are made up."""

import datetime as dt

import pytest

from dimstack.operators.erasure import erase
from dimstack.plans import app_events, upkeep, users
from tests.conftest import raw_frame

D = dt.date


def event(i, user, happened, arrived=None, evt="login"):
    at = dt.datetime(2023, 3, happened, 9)
    return {"log_id": i, "uid": user, "dev_id": 1, "evt": evt, "ts_client": at, "host": "h", "url": "/",
            "ts_server": dt.datetime(2023, 3, arrived or happened, 10)}


@pytest.fixture
def sources(spark, scratch):
    def save(table, rows):
        raw_frame(spark, table, rows).write.parquet(f"{scratch}/{table}.parquet")

    save("app_log", [event(1, 7, 28), event(2, 8, 28), event(3, None, 29), event(4, 7, 29, evt="odd"), event(5, 8, 30),
                     event(1, 7, 28, 31), event(6, 7, 29, 31), event(7, 8, 28, 31), event(8, 9, 31), event(9, 9, 31, evt="odd")])
    save("user_snapshots", [{"user_id": u, "snapshot_date": d, "signup_date": D(2022, 12, 1), "country": "US", "plan": "free"}
                            for u, d in ((7, D(2023, 3, 1)), (8, D(2023, 3, 1)), (8, D(2023, 4, 1)))])
    return scratch


def test_deleted_users_leave_every_table_and_others_stay(spark, sources):
    found = {r[0]: tuple(r[1:]) for r in upkeep.user_erasure_run(spark, sources).collect()}
    # User 7 was active on the 28th and 29th, so four daily snapshots hold them; 8 has four and 9 one.
    assert found == {"fct_app_events": (7, 2, 5, 1), "app_events_quarantine": (2, 1, 1, 1),
                     "user_activity_cumulated": (9, 4, 5, 1), "user_dimension": (3, 1, 2, 1), "user_scd2": (2, 1, 1, 1)}
    activity = upkeep.activity_table(spark, sources, "erasure_")
    version = activity.versions()
    again = erase(activity, spark.createDataFrame([(7,), (None,)], "user_id long"), "user_id")
    assert tuple(again) == (5, 0, 5, 0) and activity.versions() == version


def test_snapshots_without_deleted_users_equal_the_others_rows(spark, sources):
    found = upkeep.users_cumulative_prune_deleted(spark, sources).collect()
    whole = users.users_cumulative_activity(spark, sources).where("snapshot_date = '2023-03-31' and user_id != 7").collect()
    assert sorted(found) == sorted(whole) and {r["user_id"] for r in found} == {8, 9}


def test_late_events_change_only_their_days_and_what_follows(spark, sources):
    found = {r[0].day: tuple(r[1:]) for r in upkeep.late_facts_reprocess(spark, sources).collect()}
    assert found == {28: (2, 1, 3, 0), 29: (1, 1, 2, 1), 31: (0, 1, 1, 1)}
    facts, quarantine = app_events.fact_tables(spark, sources, "late_")
    activity = upkeep.activity_table(spark, sources, "late_")
    assert "load=000001/event_date=2023-03-30" in facts.folders()
    assert sorted(r[0] for r in quarantine.read().select("log_id").collect()) == [4, 9]
    whole = users.users_cumulative_activity(spark, sources)
    assert sorted(activity.read().collect()) == sorted(whole.collect())
    assert {f[-2:] for f in activity.folders() if f.startswith("load=000002")} == {"29", "30", "31"}

    versions = [t.versions() for t in (facts, quarantine, activity)]
    raw = app_events.read_source(spark, sources, "app_log")
    assert upkeep.take_in_arrivals(raw, D(2023, 3, 31), facts, quarantine, activity).collect() == []
    assert [t.versions() for t in (facts, quarantine, activity)] == versions
