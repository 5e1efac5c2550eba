"""The actors table: golden case, yearly steps against the one-job snapshots, the history routes."""

import pytest
from pyspark.sql import functions as F

from dimstack.plans import actors as A
from dimstack.sources.warehouse import read_partition, read_slice, read_table, stage
from tests.compare import assert_same
from tests.conftest import raw_frame

# Invented films (actor, year, rating): a1 has 9 and 9 in 1981 and 3 in 1982; a2 has 7.5 in 1981;
# a3 has 6 in 1982; a4 has 7.9 and 8.1 in 1982. One a1 row is delivered twice.
FILMS = [("a1", 1981, 9.0, "f1"), ("a1", 1981, 9.0, "f2"), ("a1", 1981, 9.0, "f2"), ("a1", 1982, 3.0, "f3"),
         ("a2", 1981, 7.5, "f4"), ("a3", 1982, 6.0, "f5"), ("a4", 1982, 7.9, "f6"), ("a4", 1982, 8.1, "f7")]
EXPECTED_1982 = {"a1": (3, "average", True), "a2": (1, "good", False), "a3": (1, "bad", True),
                 "a4": (2, "star", True)}


@pytest.fixture
def golden_years(spark):
    raw = raw_frame(spark, "actor_films", [
        {"actor": f"name {a}", "actorid": a, "film": f"film {f}", "year": y, "votes": 10, "rating": r, "filmid": f}
        for a, y, r, f in FILMS])
    return A.actor_years(raw, 1981, 1982)


def test_golden_one_job(golden_years):
    snap = A.actor_snapshots(golden_years, 1981, 1982, only=1982).collect()
    assert {r.actor_id: (len(r.films), r.quality_class, r.is_active) for r in snap} == EXPECTED_1982
    flat = A.actor_snapshots(golden_years, 1981, 1982, only=1982, with_films=False).collect()
    assert {r.actor_id: r.quality_class for r in flat} == {k: v[1] for k, v in EXPECTED_1982.items()}


def test_golden_yearly_steps(spark, golden_years, scratch):
    table = f"{scratch}/actors"
    A.advance_actors(spark, golden_years, table, 1981, 1982)
    snap = read_table(spark, table, A.ACTORS_SCHEMA).where(F.col("current_year") == 1982).collect()
    assert {r.actor_id: (len(r.films), r.quality_class, r.is_active) for r in snap} == EXPECTED_1982


def test_a_year_is_added_without_shuffling_the_films_so_far(spark, golden_years, scratch):
    stored, table = f"{scratch}/years", f"{scratch}/actors"
    years = stage(golden_years, stored, "year")
    A.advance_actors(spark, years, table, 1981, 1983, stored=stored)
    before = read_partition(spark, table, A.ACTORS_SCHEMA, "current_year", 1981)
    step = A.actor_step(before, read_slice(years, stored, "year", 1982), 1982)
    assert "hashpartitioning" not in step._jdf.queryExecution().executedPlan().toString()
    assert {r.actor_id: (len(r.films), r.quality_class, r.is_active) for r in step.collect()} == EXPECTED_1982
    idle = read_partition(spark, table, A.ACTORS_SCHEMA, "current_year", 1983).collect()
    assert {r.actor_id: (len(r.films), r.quality_class, r.is_active) for r in idle} == {
        a: (films, quality, False) for a, (films, quality, _) in EXPECTED_1982.items()}


def test_renamed_actor_keeps_one_history(spark):
    # Invented: one id whose name changes in the second year.
    raw = raw_frame(spark, "actor_films", [
        {"actor": "Old", "actorid": "x", "film": "a", "year": 2000, "rating": 5.0, "filmid": "1"},
        {"actor": "New", "actorid": "x", "film": "b", "year": 2001, "rating": 5.0, "filmid": "2"}])
    snap = A.actor_snapshots(A.actor_years(raw, 2000, 2001), 2000, 2001, only=2001).collect()
    assert [(r.actor_id, r.actor_name, len(r.films)) for r in snap] == [("x", "New", 2)]


def test_steps_equal_one_job(spark, sf_small, scratch):
    years = A._years(spark, sf_small, 1985)
    table = f"{scratch}/actors"
    A.advance_actors(spark, years, table, 1970, 1985, stop_after=1975)
    assert A.advance_actors(spark, years, table, 1970, 1985) == list(range(1976, 1986))
    folded = read_table(spark, table, A.ACTORS_SCHEMA)
    once = A.actor_snapshots(years, 1970, 1985)
    assert folded.exceptAll(once).count() == 0 and once.exceptAll(folded).count() == 0


def test_years_are_written_to_as_few_files_as_their_size_needs(spark, sf_small, tmp_path):
    A.advance_actors(spark, A._years(spark, sf_small, 1973), str(tmp_path), 1970, 1973)
    assert [len(list(tmp_path.glob(f"current_year={y}/*.parquet"))) for y in range(1970, 1974)] == [1] * 4


def test_incremental_history_equals_full_load(spark, sf_small):
    inc = A.actors_history_scd_incremental(spark, sf_small)
    full = A._history_backfill(A._years(spark, sf_small), 2022)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_costar_pairs_against_brute_force(spark, sf_small):
    got = {tuple(r) for r in A.costar_edges(spark, sf_small).collect()}
    rows = A.read_source(spark, sf_small, "actor_films").select("actorid", "filmid", "year").distinct().collect()
    by_film = {}
    for r in rows:
        by_film.setdefault(r.filmid, []).append(r)
    pairs = {}
    for film, members in by_film.items():
        for x in members:
            for y in members:
                if x.actorid < y.actorid:
                    p = pairs.setdefault((x.actorid, y.actorid), [set(), [], []])
                    p[0].add(film)
                    p[1] += [x.year, y.year]
    want = {(a, b, len(v[0]), min(v[1]), max(v[1])) for (a, b), v in pairs.items()}
    assert got == want


def test_careers_with_gaps(spark):
    active = {"steady": [2000, 2001, 2002], "back twice": [2000, 2004, 2005, 2007], "once": [2003]}
    rows = [(a, f"{a} {y}", y in years, y) for a, years in active.items() for y in range(years[0], 2011)]
    snapshots = spark.createDataFrame(rows, "actor_id string, actor_name string, is_active boolean, current_year int")
    assert {tuple(r) for r in A.career_spans(snapshots).collect()} == {
        ("steady", "steady 2010", 2000, 2002, 0, 0), ("back twice", "back twice 2010", 2000, 2007, 3, 2),
        ("once", "once 2010", 2003, 2003, 0, 0)}


def test_careers_match_the_film_list(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        snapshots = A.actor_snapshots(A._years(spark, folder), with_films=False)
        assert_same(A.career_spans(snapshots), A.CAREER_SPANS_SQL, folder)
