"""The players table: golden case, step against backfill, resume, pruning and the type-2 routes."""

import pytest
from pyspark.sql import functions as F

from dimstack.plans import players as P
from dimstack.sources.warehouse import read_table
from tests.conftest import raw_frame

# Invented seasons (season: points): Ann 2000 20, 2001 20.5, 2003 10; Bo 2001 0, 2002 12;
# Cy 2003 null; Di 2000..2003 16, 17, 18, 19. Ann's 2001 row is delivered twice.
GOLDEN = [("Ann", 2000, 20.0), ("Ann", 2001, 20.5), ("Ann", 2001, 20.5), ("Ann", 2003, 10.0),
          ("Bo", 2001, 0.0), ("Bo", 2002, 12.0), ("Cy", 2003, None),
          ("Di", 2000, 16.0), ("Di", 2001, 17.0), ("Di", 2002, 18.0), ("Di", 2003, 19.0)]

EXPECTED = {  # (player, season): (tier, years since last season, history length)
    ("Ann", 2000): ("good", 0, 1), ("Ann", 2001): ("star", 0, 2), ("Ann", 2002): ("star", 1, 2),
    ("Ann", 2003): ("bad", 0, 3), ("Bo", 2001): ("bad", 0, 1), ("Bo", 2002): ("average", 0, 2),
    ("Bo", 2003): ("average", 1, 2), ("Cy", 2003): ("bad", 0, 1), ("Di", 2000): ("good", 0, 1),
    ("Di", 2001): ("good", 0, 2), ("Di", 2002): ("good", 0, 3), ("Di", 2003): ("good", 0, 4)}


@pytest.fixture
def golden_rows(spark):
    raw = raw_frame(spark, "player_seasons",
                    [{"player_name": n, "season": s, "pts": p, "gp": 10, "height": "6-8"} for n, s, p in GOLDEN])
    return P.player_season_rows(raw, 2000, 2003)


def _cells(df):
    return {(r.player_name, r.current_season): (r.scoring_class, r.years_since_last_season, len(r.season_stats))
            for r in df.collect()}


def test_golden_snapshots_in_one_job(golden_rows):
    snaps = P.player_snapshots(golden_rows, 2000, 2003)
    assert _cells(snaps) == EXPECTED
    assert all(r.is_active == (r.years_since_last_season == 0) for r in snaps.collect())


def test_golden_season_steps(spark, golden_rows, scratch):
    table = f"{scratch}/players"
    P.advance_players(spark, golden_rows, table, 2000, 2003)
    assert _cells(read_table(spark, table, P.PLAYERS_SCHEMA)) == EXPECTED


def test_golden_improvement_order(golden_rows):
    snap = P.player_snapshots(golden_rows, 2000, 2003, only=2003)
    from dimstack.operators.cumulative import improvement_top_k
    top = improvement_top_k(snap, "player_name", "season_stats", "pts", 10, "f", "l", "r").collect()
    assert [r.player_name for r in top] == ["Cy", "Bo", "Di", "Ann"]
    assert [r.r for r in top][1:] == [12.0, pytest.approx(1.1875), 0.5]
    assert top[0].r is None


def test_golden_scd_full_and_incremental(spark, golden_rows):
    states = P.player_states(golden_rows, 2000, 2003)
    full = P.player_scd_backfill_df(states, 2003)
    expected = {("Ann", "good", True, 2000, 2000), ("Ann", "star", True, 2001, 2001),
                ("Ann", "star", False, 2002, 2002), ("Ann", "bad", True, 2003, 2003),
                ("Bo", "bad", True, 2001, 2001), ("Bo", "average", True, 2002, 2002),
                ("Bo", "average", False, 2003, 2003), ("Cy", "bad", True, 2003, 2003),
                ("Di", "good", True, 2000, 2003)}
    got = {tuple(r)[:5] for r in full.collect()}
    assert got == expected and full.count() == 9
    prev = P.player_scd_backfill_df(P.player_states(golden_rows, 2000, 2002), 2002)
    snap = P.player_snapshots(golden_rows, 2000, 2003, only=2003)
    inc = P.player_scd_step_df(prev, snap, 2003)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, full.collect()))


def test_null_change_makes_separate_streaks(spark):
    # A tracked value A, null, A gives three streaks, never overlapping ones.
    from dimstack.operators.scd import scd2_backfill
    df = spark.createDataFrame([("x", 1, "A"), ("x", 2, None), ("x", 3, "A")], "k string, p int, v string")
    rows = sorted((tuple(r) for r in scd2_backfill(df, ["k"], "p", ["v"], "s", "e", "asof", 3).collect()),
                  key=lambda r: r[2])
    assert rows == [("x", "A", 1, 1, 3), ("x", None, 2, 2, 3), ("x", "A", 3, 3, 3)]


def test_absent_entity_keeps_its_open_row(spark):
    from dimstack.operators.scd import scd2_step
    scd = spark.createDataFrame([("x", "A", 1, 2, 2)], "k string, v string, s int, e int, asof int")
    today = spark.createDataFrame([], "k string, v string")
    out = [tuple(r) for r in scd2_step(scd, today, ["k"], ["v"], "s", "e", "asof", 3).collect()]
    assert out == [("x", "A", 1, 2, 3)]


def test_steps_equal_backfill_and_resume(spark, sf_small, scratch):
    rows = P._rows(spark, sf_small, 2001)
    table = f"{scratch}/players"
    ran = P.advance_players(spark, rows, table, 1996, 2001, stop_after=1998)
    assert ran == [1996, 1997, 1998]
    ran = P.advance_players(spark, rows, table, 1996, 2001)
    assert ran == [1999, 2000, 2001]
    folded = read_table(spark, table, P.PLAYERS_SCHEMA)
    once = P.player_snapshots(rows, 1996, 2001)
    assert folded.exceptAll(once).count() == 0 and once.exceptAll(folded).count() == 0
    # Rerunning a season replaces only its own partition, with the same content.
    from dimstack.operators.fold import run_step
    run_step(spark, table, P.PLAYERS_SCHEMA, "current_season", 2000, 1999,
             lambda prev, s: P.player_step(prev, rows, s), ["player_name", "current_season"], "players")
    again = read_table(spark, table, P.PLAYERS_SCHEMA)
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_step_refuses_a_missing_previous_season(spark, sf_small, scratch):
    from dimstack.operators.fold import MissingPeriod, run_step
    rows = P._rows(spark, sf_small, 2000)
    with pytest.raises(MissingPeriod):
        run_step(spark, f"{scratch}/players", P.PLAYERS_SCHEMA, "current_season", 2000, 1999,
                 lambda prev, s: P.player_step(prev, rows, s), ["player_name", "current_season"], "players")


def test_pruned_snapshot_equals_pruned_steps(spark, sf_small, scratch):
    rows = P._rows(spark, sf_small)
    table = f"{scratch}/pruned"
    P.advance_players(spark, rows, table, max_inactive=5)
    steps = read_table(spark, table, P.PLAYERS_SCHEMA).where(F.col("current_season") == 2022)
    once = P.prune_inactive_snapshot(rows, 2022, 5).select(*P.PLAYER_COLUMNS)
    assert steps.exceptAll(once).count() == 0 and once.exceptAll(steps).count() == 0
    assert once.where(F.col("years_since_last_season") > 5).count() == 0


def test_full_and_incremental_scd_agree(spark, sf_small):
    assert P.scd_rerun_diff(spark, sf_small).count() == 0


def test_recent_form_reads_the_snapshot_without_a_shuffle(spark, sf_small):
    rows = P._rows(spark, sf_small)
    from dimstack.sources.warehouse import new_run_dir
    path = new_run_dir(spark, "recent_form_test")
    P.player_snapshots(rows, only=2022).write.parquet(path)
    plan = P.recent_form(spark.read.schema(P.PLAYERS_SCHEMA).parquet(path), 2022, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
