"""Tables that are loaded again, in part, after a stop, or from other sources. All rows are made up."""

import os

import pytest
from pyspark.sql import types as T

from dimstack.operators.quality import KeyViolation
from dimstack.operators.versions import LostRace, VersionedTable
from dimstack.plans import players
from dimstack.sources.warehouse import source_stamp
from tests.conftest import raw_frame

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("day", T.IntegerType())])


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def held(df):
    return sorted(map(tuple, df.collect()))


def test_a_version_replaces_the_listed_partitions_and_keeps_the_files_of_others(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, "day", ("k",))
    assert held(table.read()) == [] and table.versions() == []
    assert held(table.replace(rows(spark, (1, 1), (2, 2), (3, 3)))) == [(1, 1), (2, 2), (3, 3)]
    before = table.read()
    assert held(table.replace(rows(spark, (4, 2)), [2, 3])) == [(1, 1), (4, 2)]
    assert table.folders() == ["load=000001/day=1", "load=000002/day=2"]
    assert table.superseded() == ["load=000001/day=2", "load=000001/day=3"]
    assert held(before) == [(1, 1), (2, 2), (3, 3)]
    assert held(table.read([1])) == [(1, 1)] and held(table.read([7])) == []


def test_what_fails_the_key_check_is_never_published(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, None, ("k",))
    table.replace(rows(spark, (1, 1)))
    with pytest.raises(KeyViolation):
        table.replace(rows(spark, (2, 1), (2, 2)))
    assert held(table.read()) == [(1, 1)]
    assert held(table.replace(rows(spark, (5, 1)))) == [(5, 1)]
    with pytest.raises(LostRace):
        table.publish(f"{scratch}/t/load=000003")


def test_a_stopped_load_goes_on_only_over_the_same_sources(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, "day")
    first = table.open_load("a")
    assert table.open_load("a") == first and table.open_load("b") != first


def test_a_stopped_backfill_resumes_at_the_first_missing_season(spark, scratch, monkeypatch):
    raw_frame(spark, "player_seasons", [{"player_name": n, "season": s, "pts": 10.0, "gp": 1}
                                        for n in ("Ann", "Bea") for s in (1996, 1997, 1998)]
              ).write.parquet(f"{scratch}/player_seasons.parquet")
    step, asked = players.player_step, []

    def stops_in_1998(prev, rows, season, *more):
        asked.append(season)
        if len(asked) == 3:
            raise RuntimeError("stopped")
        return step(prev, rows, season, *more)

    monkeypatch.setattr(players, "player_step", stops_in_1998)
    with pytest.raises(RuntimeError):
        players.players_sequential_backfill(spark, scratch, 1999)
    found = players.players_sequential_backfill(spark, scratch, 1999)
    assert asked == [1996, 1997, 1998, 1998, 1999]
    assert found.groupBy("current_season").count().count() == 4
    players.players_sequential_backfill(spark, scratch, 1999)
    assert asked[5:] == [1996, 1997, 1998, 1999], "a finished load isn't taken up again"


def test_a_table_written_anew_has_another_stamp(spark, scratch):
    path = f"{scratch}/source"
    rows(spark, (1, 1)).write.parquet(path)
    first = source_stamp(spark, path)
    os.utime(path, (1, 1))
    assert source_stamp(spark, path) != first
