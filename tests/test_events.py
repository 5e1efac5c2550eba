"""Event operators against straightforward per-user loops on small invented logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dimstack.operators import events as ev
from dimstack.plans import app_events as E

T0 = dt.datetime(2023, 1, 1, 23, 0, 0)


def _brute_sessions(events, gap):
    out = []
    for user in sorted({u for u, _ in events}):
        times = sorted(t for u, t in events if u == user)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((user, start, prev, n))
    return sorted(out)


def test_sessions_cross_bucket_borders(spark):
    rng = random.Random(7)
    events = []
    for user in (1, 2, 3):
        t = T0
        for _ in range(300 if user == 1 else 40):  # user 1 holds most events
            t += dt.timedelta(seconds=rng.choice([5, 60, 600, 1700, 1801, 1900, 7200]))
            events.append((user, t))
            if rng.random() < 0.1:
                events.append((user, t))  # equal times stay in one session
    df = spark.createDataFrame(events, "user_id long, event_time timestamp_ntz")
    got = ev.sessionize(df, "user_id", "event_time", 1800, bucket_seconds=3600,
                        aggs=[F.count(F.lit(1)).alias("events")])
    got = sorted(tuple(r) for r in got.select("user_id", "session_start", "session_end", "events").collect())
    assert got == _brute_sessions(events, dt.timedelta(seconds=1800))


def test_within_after_is_inclusive_and_per_user(spark):
    left = spark.createDataFrame([(1, 1, T0), (2, 1, T0 + dt.timedelta(minutes=10)), (3, 2, T0)],
                                 "log_id long, user_id long, event_time timestamp_ntz")
    right = spark.createDataFrame([(1, T0 + dt.timedelta(minutes=5)), (2, T0 + dt.timedelta(minutes=6))],
                                  "user_id long, event_time timestamp_ntz")
    got = ev.within_after(left, right, "user_id", "event_time", "event_time", 300)
    assert sorted(r.log_id for r in got.collect()) == [1]


def test_funnel_on_an_invented_log(spark):
    rows = [  # (log_id, user, type, minutes after T0, variant)
        (1, 1, "notification_sent", 0, "blue_01"), (2, 1, "notification_clicked", 5, None),
        (3, 1, "purchase", 10, "blue_01"), (4, 2, "notification_sent", 0, "blue_01"),
        (5, 2, "notification_clicked", 6, None), (6, 3, "notification_sent", 0, None),
        (7, None, "notification_sent", 0, "blue_01")]
    facts = spark.createDataFrame(
        [(i, u, t, T0 + dt.timedelta(minutes=m), v) for i, u, t, m, v in rows],
        "log_id long, user_id long, event_type string, event_time timestamp_ntz, variant string")
    got = {r.variant: (r.sent, r.clicked, r.purchased) for r in E.notification_funnel_df(facts).collect()}
    assert got == {"blue_01": (2, 1, 1), None: (1, 0, 0)}


def test_amount_text_parsing(spark):
    # Invented amount texts, including the dirty forms collectors send.
    from dimstack.functions.columns import decimal_text_to_double
    df = spark.createDataFrame([("12.50",), ("3,25",), ("",), ("NaN",), (None,), ("1.2.3",), (" 7 ",)], "a string")
    got = [r[0] for r in df.select(decimal_text_to_double("a")).collect()]
    assert got == [12.5, 3.25, None, None, None, None, 7.0]


def test_minutes_text_parsing(spark):
    from dimstack.functions.columns import seconds_from_minutes_text
    df = spark.createDataFrame([("12:34",), ("0:05",), (None,), ("12",), ("ab:cd",)], "m string")
    assert [r[0] for r in df.select(seconds_from_minutes_text("m")).collect()] == [754, 5, None, None, None]


def test_props_map_last_value_wins(spark, scratch):
    # Invented raw log rows with repeated, nested and invalid properties.
    from dimstack.sources.tables import SCHEMAS
    base = dict(uid=1, dev_id=1, evt="login", ts_client=T0, ts_server=T0, host="h", url="/")
    rows = [dict(base, log_id=1, props='{"a":"1","b":{"x":2},"a":"3","c":null}'),
            dict(base, log_id=2, props="not json"), dict(base, log_id=3, props=None)]
    schema = SCHEMAS["app_log"]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    raw.write.parquet(f"{scratch}/app_log.parquet")
    got = sorted(tuple(r) for r in E.props_attribute_map(spark, scratch).collect())
    assert got == [(1, "a", "3"), (1, "b", '{"x":2}'), (1, "c", None)]
