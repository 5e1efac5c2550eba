"""Joins of facts with histories, and the split of a widened log, on rows made up by hand."""

import datetime as dt

from dimstack.plans import app_events, histories


def test_facts_take_the_class_of_their_own_season(spark):
    facts = spark.createDataFrame([(1, 7, 2000), (2, 7, 2002), (3, 8, 2002)], "game_id long, player_id long, season int")
    names = spark.createDataFrame([(2000, 7, "Ann"), (2002, 7, "Ann"), (2002, 8, "Bo")], "season int, player_id long, player_name string")
    versions = spark.createDataFrame([("Ann", 1999, 2001, "bad"), ("Ann", 2002, 2022, "star"), ("Bo", 1999, 2001, "good")],
                                     "player_name string, start_season int, end_season int, scoring_class string")
    found = {r["game_id"]: r["scoring_class"] for r in histories.facts_with_class(facts, names, versions).collect()}
    assert found == {1: "bad", 2: "star", 3: None}


def test_latest_known_property_wins(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
    rows = [(1, 5, t1, "a", "old"), (2, 5, t2, "a", "new"), (3, 5, t2, "a", "newest"), (4, 5, t2, "b", None), (5, 5, t1, "b", ""),
            (6, None, t2, "a", "x"), (7, 6, t1, "A", "y")]
    df = spark.createDataFrame(rows, "log_id long, user_id long, event_time timestamp_ntz, prop_key string, prop_value string")
    found = {r["user_id"]: (r["attributes"], r["n_attributes"]) for r in app_events.latest_properties(df).collect()}
    assert found == {5: ({"a": "newest", "b": ""}, 2), 6: ({"A": "y"}, 1)}


def test_period_ranges_count_gaps(spark):
    years = spark.createDataFrame([(1999,), (2003,), (2003,), (None,)], "y int")
    assert tuple(histories.period_range(years, "t").first()) == ("t", "1999", "2003", 2, 3)
    days = spark.createDataFrame([(dt.date(2023, 1, 30),), (dt.date(2023, 2, 2),)], "d date")
    assert tuple(histories.period_range(days, "t").first()) == ("t", "2023-01-30", "2023-02-02", 2, 2)
    assert tuple(histories.period_range(days.limit(0), "t").first()) == ("t", None, None, 0, 0)


def test_jobs_account_for_every_fact(spark, sf_small):
    from dimstack.plans.box_scores import box_score_facts

    facts = box_score_facts(spark, sf_small)
    stats = histories.player_scd_point_in_time_stats(spark, sf_small)
    total = facts.selectExpr("sum(coalesce(pts, 0))").first()[0]
    assert stats.selectExpr("sum(total_pts)").first()[0] == total
    assert histories.player_game_log_split(spark, sf_small).selectExpr("sum(player_rows)").first()[0] == facts.count()
    assert histories.cumulation_period_range(spark, sf_small).count() == 3
    assert app_events.user_attribute_map(spark, sf_small).where("n_attributes > 0").count() > 0
