"""Each query against an independent DuckDB statement of its result, at sf0.01."""

import pytest

from dimstack.plans import app_events, box_scores, identities, ingest, players, user_metrics, users
from tests.compare import assert_same

CASES = [
    (players.players_history_unnest, players.HISTORY_UNNEST_SQL),
    (players.players_improvement_top10, players.IMPROVEMENT_TOP10_SQL),
    (players.players_recent_form, players.RECENT_FORM_SQL),
    (players.players_growth_accounting, players.GROWTH_ACCOUNTING_SQL),
    (players.player_master_data, players.MASTER_DATA_SQL),
    (app_events.app_log_fact_load, app_events.FACTS_SQL),
    (app_events.daily_active_users, app_events.DAILY_ACTIVE_USERS_SQL),
    (app_events.bounded_window_counts, app_events.BOUNDED_WINDOW_COUNTS_SQL),
    (app_events.late_arrival_report, app_events.LATE_ARRIVAL_SQL),
    (app_events.purchase_revenue_daily, app_events.PURCHASE_REVENUE_SQL),
    (app_events.notification_funnel, app_events.NOTIFICATION_FUNNEL_SQL),
    (app_events.sessionize_events, app_events.SESSIONIZE_SQL),
    (app_events.app_log_quality_report, app_events.APP_LOG_QUALITY_SQL),
    (app_events.dimension_additivity, app_events.DIMENSION_ADDITIVITY_SQL),
    (box_scores.team_season_records, box_scores.TEAM_SEASON_RECORDS_SQL),
    (box_scores.game_details_fact_load, box_scores.FACTS_SQL),
    (box_scores.season_top_scorers, box_scores.SEASON_TOP_SCORERS_SQL),
    (box_scores.box_score_quality_report, box_scores.BOX_SCORE_QUALITY_SQL),
    (box_scores.team_points_cube, box_scores.TEAM_POINTS_CUBE_SQL),
    (box_scores.graph_vertex_counts, box_scores.VERTEX_COUNTS_SQL),
    (box_scores.player_network_degree, box_scores.NETWORK_DEGREE_SQL),
    (users.user_snapshot_load, users.CLEAN_USERS_SQL),
    (users.user_scd2_open_ended, users.VERSIONS_SQL),
    (users.user_scd_type0, users.SCD_TYPE0_SQL),
    (users.user_scd_type1, users.SCD_TYPE1_SQL),
    (users.user_scd_type3, users.SCD_TYPE3_SQL),
    (users.user_growth_accounting, users.USER_GROWTH_SQL),
    (users.user_master_data, users.USER_MASTER_DATA_SQL),
    (ingest.enum_violations, ingest.ENUM_VIOLATIONS_SQL),
    (user_metrics.user_metrics_cube, user_metrics.METRICS_CUBE_SQL),
    (user_metrics.user_activity_bitmap, user_metrics.ACTIVITY_BITMAP_SQL),
    (user_metrics.user_plan_churn_by_cohort, user_metrics.PLAN_CHURN_SQL),
    (identities.player_identity_bridge, identities.IDENTITY_BRIDGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    """The same on the small copy with extra nulls, repeated rows and repeated keys."""
    assert_same(query(spark, odd_dir), sql, odd_dir)
