"""Reports and loads with the rows they must return on small tables. All rows are made up."""

import datetime as dt

import pytest

from dimstack.operators.quality import row_digest, table_diff
from dimstack.plans import app_events, box_scores, users
from tests.conftest import raw_frame

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_digests_tell_rows_apart_by_values_and_nulls(spark):
    df = spark.createDataFrame([("x", None, 1), (None, "x", 1), ("x", None, 1), ("x", "", 1), (None, None, 1), (None, None, None)],
                               "a string, b string, c int")
    assert df.select(row_digest(df)).distinct().count() == df.distinct().count() == 5


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(table, made):
        raw_frame(spark, table, made).write.parquet(f"{folder}/{table}.parquet")

    def event(i, user, day, evt="login", amount=None):
        at = dt.datetime.combine(day, dt.time(9))
        return {"log_id": i, "uid": user, "dev_id": 1, "evt": evt, "ts_client": at, "ts_server": at, "host": "h", "url": "/",
                "amount_txt": amount}

    save("app_log", [event(1, 7, D(2023, 1, 2)), event(2, 7, D(2023, 1, 10)), event(3, 8, D(2023, 1, 3)),
                     event(4, 7, D(2023, 1, 31), "purchase", "5,50"), event(5, 7, D(2023, 2, 1), "purchase", "7"),
                     event(6, 9, D(2023, 2, 1), "purchase", "1")])
    snaps = [(7, D(2023, 1, 1), "us ", "free"), (7, D(2023, 2, 1), "US", "pro"), (7, D(2023, 4, 1), "US", "pro"),
             (8, D(2023, 3, 1), "DE", "plus"), (8, D(2023, 4, 1), "FR", "plus"), (9, D(2023, 3, 1), "DE", "free")]
    save("user_snapshots", [{"user_id": u, "snapshot_date": d, "signup_date": D(2022, 12, 1), "country": c, "plan": p}
                            for u, d, c, p in snaps])
    save("game_details", [{"game_id": g, "player_id": i, "player_name": n, "team_id": t, "team_abbreviation": f"T{t}", "pts": p}
                          for g, i, n, t, p in ((1, 1, "Zoe", 1, 10), (1, 2, "Ann", 1, 4), (1, 3, "Bea", 2, None),
                                                (2, 1, "Zoe", 1, 30), (2, 2, "Ann", 2, 6))])
    return folder


def test_purchases_take_the_plan_of_their_day(spark, tables):
    found = rows(users.purchases_point_in_time(spark, tables).drop("event_time"))
    assert found == [(4, 7, 5.5, "free", "US"), (5, 7, 7.0, "pro", "US"), (6, 9, 1.0, None, None)]


def test_the_cumulative_table_carries_every_active_day(spark, tables):
    table = users.users_cumulative_activity(spark, tables)
    found = rows(table.where("snapshot_date in ('2023-01-03', '2023-01-10')"))
    a, b, c = D(2023, 1, 2), D(2023, 1, 3), D(2023, 1, 10)
    assert found == [(7, c, [a, c], True, 0), (7, b, [a], False, 1), (8, c, [b], False, 7), (8, b, [b], True, 0)]
    assert table.count() == 89 + 88 + 59


def test_retention_counts_every_later_week(spark, tables):
    found = {r[:2]: r[2:] for r in rows(users.weekly_retention_cohorts(spark, tables))}
    first = D(2023, 1, 2)
    assert [found[first, n] for n in range(6)] == [(2, 2), (2, 1), (2, 0), (2, 0), (2, 1), (2, 0)]
    assert found[D(2023, 1, 30), 0] == (1, 1) and len(found) == 13 + 9


def test_daily_snapshots_pack_to_one_row_a_user(spark, tables):
    days = users.user_daily_snapshots(spark, tables)
    assert rows(days.where("snapshot_date = '2023-01-31'")) == [(7, D(2023, 1, 31), "US", "free")]
    assert rows(days.where("snapshot_date = '2023-04-01'")) == [
        (7, D(2023, 4, 1), "US", "pro"), (8, D(2023, 4, 1), "FR", "plus"), (9, D(2023, 4, 1), "DE", "free")]
    packed = users.user_snapshot_pack(spark, tables)
    assert rows(packed.select("user_id", "n_days")) == [(7, 91), (8, 32), (9, 32)]
    back = packed.selectExpr("user_id", "inline(days)")
    assert back.count() == days.count() and back.exceptAll(days.select(*back.columns)).count() == 0


def test_the_newest_snapshot_updates_inserts_and_keeps(spark, tables):
    found = rows(users.user_dimension_upsert(spark, tables).select("user_id", "updated_from", "country"))
    assert found == [(7, D(2023, 4, 1), "US"), (8, D(2023, 4, 1), "FR"), (9, D(2023, 3, 1), "DE")]


def test_days_without_or_with_few_facts_are_reported(spark, tables):
    found = rows(app_events.partition_completeness(spark, tables, "2023-01-31", "2023-02-02"))
    assert found == [(D(2023, 2, 2), 0, 0.5, "missing")]


def test_graph_reports_read_players_through_their_edges(spark, tables):
    assert rows(box_scores.graph_max_points_per_player(spark, tables)) == [("Ann", 6), ("Zoe", 30)]
    # The subject of an edge has the greater name; Zoe has 2 games and 40 points, Bea no points at all.
    assert rows(box_scores.graph_neighbor_profile(spark, tables)) == [
        ("Bea", "2", "plays_against", None, None, "1"),
        ("Zoe", "2", "plays_against", pytest.approx(0.05), "30", "1"),
        ("Zoe", "2", "shares_team", pytest.approx(0.05), "10", "1"),
        ("Zoe", "3", "plays_against", pytest.approx(0.05), "10", "1")]
    edges = box_scores.graph_plays_on_edges(spark, tables).selectExpr(
        "subject_identifier", "object_identifier", "from_json(properties, 'num_games int, total_points int, first_game_id int') p")
    assert rows(edges.select("subject_identifier", "object_identifier", "p.*")) == [
        ("1", "1", 2, 40, 1), ("2", "1", 1, 4, 1), ("2", "2", 1, 6, 2), ("3", "2", 1, None, 1)]


def test_a_diff_shows_each_surplus_copy_on_its_side(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "old")], "k long, v string")
    b = spark.createDataFrame([("x", 1), (None, 2), ("new", 3)], "v string, k long")
    assert rows(table_diff(a, b, "full", "step")) == [("full", 1, "x"), ("full", 3, "old"), ("step", 3, "new")]
