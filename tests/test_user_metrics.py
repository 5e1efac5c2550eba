"""User metrics on made-up rows, and the bit counts against the reports that read date arrays."""

import datetime as dt

from dimstack.plans import identities, user_metrics, users
from tests.conftest import raw_frame

D = dt.date


def test_bits_unpack_to_the_days_and_count_like_the_date_arrays(spark, sf_small):
    bitmap = user_metrics.user_activity_bitmap(spark, sf_small)
    days = user_metrics.all_activity_days(spark, sf_small).distinct()
    back = user_metrics.unpack_bitmap(bitmap)
    assert back.exceptAll(days).count() == days.exceptAll(back).count() == 0
    report = users.user_activity_l7_l28(spark, sf_small)
    for n in (7, 28):
        counts = user_metrics.active_days_until(bitmap, users.ACTIVITY_END, n).where("active_days > 0")
        want = report.select("user_id", f"active_days_{n}").where(f"active_days_{n} > 0")
        assert sorted(counts.collect()) == sorted(want.collect())


def test_a_user_away_for_28_days_or_on_a_lower_plan_has_churned(spark):
    start = D(2023, 1, 1)

    def user(u, plans, active):
        snaps = [(u, start + dt.timedelta(days=31 * i), start, "US", p, None, None) for i, p in enumerate(plans)]
        return snaps, [(u, start + dt.timedelta(days=n)) for n in active]

    made = [user(1, ["pro"], [1, 30]),            # 28 days between the two
            user(2, ["pro"], [1, 29]),            # 27 days
            user(3, ["pro", "plus"], [9, 20, 40, 60, 80]),   # lower on day 31
            user(4, ["free", "pro"], [2])]        # away from day 3 on
    clean = spark.createDataFrame([r for s, _ in made for r in s], users.USER_SCHEMA)
    days = spark.createDataFrame([r for _, a in made for r in a], "user_id long, event_date date")
    found = user_metrics.early_churn(clean, days, (30, 90), start, D(2023, 3, 31)).collect()
    rows = {r["signup_plan"]: tuple(r)[2:] for r in found}
    assert rows == {"pro": (3, 1, 1 / 3, 0, 0, None), "free": (1, 1, 1.0, 0, 0, None)}
    later = user_metrics.early_churn(clean, days, (30, 90), start, D(2023, 4, 1)).where("signup_plan = 'pro'").first()
    assert (later["users_90"], later["churned_90"]) == (3, 3)


def test_players_are_linked_by_team_then_by_name(spark):
    seasons = raw_frame(spark, "player_seasons", [{"player_name": n, "season": 2000, "team_abbreviation": t} for n, t in
                                                  (("Ann ", "A"), ("Ann", "B"), ("Ann", "C"), ("Bea", "Z"), ("Cy", None), ("Cy", None))])
    details = raw_frame(spark, "game_details", [{"game_id": g, "player_id": i, "player_name": n, "team_abbreviation": t} for g, i, n, t in
                                                ((1, 1, "Ann", "A"), (1, 2, "Ann", "B"), (1, 3, "Ann", "B"), (1, 4, "Bea", "A"), (2, 9, "Cy", None))])
    games = raw_frame(spark, "games", [{"game_id": 1, "season": 2000}])
    found = {tuple(r[:3:2]): tuple(r[3:]) for r in identities.link_players(seasons, details, games).collect()}
    assert found == {("Ann", "A"): (1, "team", 3), ("Ann", "B"): (None, "ambiguous", 3), ("Ann", "C"): (None, "ambiguous", 3),
                     ("Bea", "Z"): (4, "name", 1), ("Cy", None): (None, "none", 0)}
