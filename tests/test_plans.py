"""Plan shape of the one-job queries: no pair-everything joins, no Python in the hot path, pruned scans."""

import contextlib
import io
import os

import pytest

from dimstack.plans import actors, app_events, box_scores, ingest, players, users
from dimstack.sources.tables import SCHEMAS

QUERIES = [
    players.players_history_unnest, players.players_improvement_top10, players.players_recent_form,
    players.player_tier_transitions, players.players_growth_accounting, players.players_prune_inactive,
    players.player_master_data, players.scd2_change_classes, players.player_scd_backfill,
    actors.actor_quality_distribution, actors.actor_identity_conflicts, actors.costar_edges,
    actors.actors_history_scd_backfill,
    box_scores.team_season_records, box_scores.season_top_scorers, box_scores.player_game_log_denormalized,
    box_scores.box_score_quality_report, box_scores.team_points_cube, box_scores.season_points_quantiles_approx,
    box_scores.graph_pair_edges, box_scores.graph_plays_on_edges, box_scores.player_network_degree,
    app_events.notification_funnel, app_events.variant_click_test, app_events.purchase_revenue_daily,
    app_events.late_arrival_report, app_events.sessionize_events, app_events.props_attribute_map,
    app_events.daily_active_users, app_events.daily_active_users_approx, app_events.variant_reach_approx,
    app_events.top_viewed_products_approx, app_events.dimension_additivity, app_events.app_events_with_devices,
    app_events.bounded_window_counts, app_events.app_log_quality_report,
    users.user_scd2_open_ended, users.user_scd_type0, users.user_scd_type1, users.user_scd_type3,
    users.user_snapshot_pack, users.user_activity_l7_l28, users.user_growth_accounting,
    users.weekly_retention_cohorts, users.purchases_point_in_time, users.user_master_data,
    ingest.primary_key_violations, ingest.enum_violations,
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_python_operators(spark, tiny, query):
    plan = plan_text(query(spark, tiny))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas"):
        assert bad not in plan, f"{query.__name__} plans {bad}"


def read_schemas(plan):
    return [line.split("ReadSchema:", 1)[1].strip() for line in plan.splitlines() if "ReadSchema:" in line]


def test_scans_read_only_the_columns_a_query_needs(spark, tiny):
    plan = plan_text(actors.actor_identity_conflicts(spark, tiny))
    assert read_schemas(plan) and all(s == "struct<actor:string,actorid:string>" for s in read_schemas(plan))
    plan = plan_text(box_scores.player_network_degree(spark, tiny))
    wide = len(SCHEMAS["game_details"].fields)
    assert read_schemas(plan) and all(s.count(":") < wide for s in read_schemas(plan))
    assert "PushedFilters: [IsNotNull(game_id), IsNotNull(player_id)]" in plan
