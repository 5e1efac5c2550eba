"""Property graph golden case and the graph algorithms against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimstack.operators import graph
from dimstack.plans import box_scores as B
from tests.conftest import raw_frame

# Invented box scores: (game, player id, name, team, points); Ann's game-1 row is re-sent.
BOX = [(1, 10, "Ann", "AAA", 12), (1, 10, "Ann", "AAA", 12), (1, 11, "Bo", "AAA", None),
       (1, 12, "Cy", "BBB", 7), (2, 10, "Ann", "AAA", 30), (2, 11, "Bo", "BBB", 5)]


@pytest.fixture
def box(spark):
    return raw_frame(spark, "game_details", [
        {"game_id": g, "player_id": p, "player_name": n, "team_abbreviation": t, "team_id": 100 if t == "AAA" else 200,
         "pts": pts, "min": "10:00"} for g, p, n, t, pts in BOX])


def test_golden_vertices_and_edges(spark, box):
    games = raw_frame(spark, "games", [{"game_id": 1, "home_team_id": 100, "visitor_team_id": 200,
                                        "pts_home": 90, "pts_away": 80, "home_team_wins": 1},
                                       {"game_id": 2, "home_team_id": 200, "visitor_team_id": 100}])
    teams = raw_frame(spark, "teams", [{"team_id": 100, "abbreviation": "AAA"}, {"team_id": 200, "abbreviation": "BBB"}])
    v = B.graph_vertices(box, games, teams)
    props = {r.identifier: r.properties for r in v.where(F.col("type") == "player").collect()}
    import json
    got = {k: (json.loads(p)["number_of_games"], json.loads(p)["total_points"]) for k, p in props.items()}
    assert got == {"10": (3, 54), "11": (2, 5), "12": (1, 7)}
    game2 = json.loads(v.where((F.col("type") == "game") & (F.col("identifier") == "2")).first().properties)
    assert game2 == {"pts_home": None, "pts_away": None, "winning_team": 100}
    apps = B.appearances(box)
    plays_in = B.plays_in_edges(apps).collect()
    assert len(plays_in) == 5
    bo1 = [json.loads(r.properties) for r in plays_in if (r.subject_identifier, r.object_identifier) == ("11", "1")]
    assert bo1 == [{"start_position": None, "pts": None, "team_id": 100, "team_abbreviation": "AAA"}]
    pairs = {(r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties)
             for r in B.pair_edges(apps).collect()}
    assert pairs == {
        ("11", "10", "shares_team"): {"num_games": 1, "subject_points": None, "object_points": 12},
        ("11", "10", "plays_against"): {"num_games": 1, "subject_points": 5, "object_points": 30},
        ("12", "10", "plays_against"): {"num_games": 1, "subject_points": 7, "object_points": 12},
        ("12", "11", "plays_against"): {"num_games": 1, "subject_points": 7, "object_points": None}}


def _random_memberships(seed, members=40, groups=25, per_group=4):
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        for m in rng.sample(range(members), rng.randint(1, per_group)):
            rows.append((m, g))
    rows += [(m, None) for m in range(members, members + 3)]  # members without any group
    return rows


def test_components_against_union_find(spark):
    rows = _random_memberships(1)
    df = spark.createDataFrame(rows, "member long, group long")
    got = {r.member: (r.component, r.component_size) for r in graph.bipartite_components(df).collect()}
    parent = {m: m for m, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_group = {}
    for m, g in rows:
        if g is not None:
            by_group.setdefault(g, []).append(m)
    for ms in by_group.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {m: find(m) for m in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {m: (c, sizes[c]) for m, c in comp.items()}


def test_hops_against_bfs(spark):
    rows = [(m, g) for m, g in _random_memberships(2) if g is not None]
    df = spark.createDataFrame(rows, "member long, group long")
    src = min(m for m, _ in rows)
    got = {r.member: r.hops for r in graph.bipartite_hops(df, src).collect()}
    adj = {}
    by_group = {}
    for m, g in rows:
        by_group.setdefault(g, set()).add(m)
    for ms in by_group.values():
        for m in ms:
            adj.setdefault(m, set()).update(ms - {m})
    dist, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for m in frontier:
            for n in adj.get(m, ()):
                if n not in dist:
                    dist[n] = dist[m] + 1
                    nxt.append(n)
        frontier = nxt
    assert got == dist


def test_pagerank_against_dense_solution(spark):
    rows = _random_memberships(3)
    df = spark.createDataFrame(rows, "member long, group long")
    got = {r.member: r.rank for r in graph.weighted_pagerank(df).collect()}
    members = sorted({m for m, _ in rows})
    ix = {m: i for i, m in enumerate(members)}
    n = len(members)
    w = np.zeros((n, n))
    by_group = {}
    for m, g in set(rows):
        if g is not None:
            by_group.setdefault(g, set()).add(m)
    for ms in by_group.values():
        for a in ms:
            for b in ms:
                if a != b:
                    w[ix[a], ix[b]] += 1
    d = 0.85
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (w.T @ share + dangling / n)
    for m in members:
        assert got[m] == pytest.approx(r[ix[m]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_a_long_chain_of_members_is_followed_to_its_end(spark):
    links = spark.createDataFrame([(i + k, i) for i in range(25) for k in (0, 1)], "member long, group long")
    hops = {r["member"]: r["hops"] for r in graph.bipartite_hops(links, F.lit(0).cast("long")).collect()}
    assert hops == {i: i for i in range(26)}


def test_pagerank_takes_no_more_iterations_for_more_members(spark, monkeypatch):
    frame, taken = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: taken.append(1) or checkpoint(self, *a))
    rows, counts = [(m, g) for g in range(12) for m in (g, g + 1, g % 5, g % 7)], []
    for copies in (1, 300):
        taken.clear()
        many = [(m + 100 * c, g + 100 * c) for c in range(copies) for m, g in rows]
        graph.weighted_pagerank(spark.createDataFrame(many, "member long, group long"))
        counts.append(len(taken))
    assert counts[1] == counts[0]
