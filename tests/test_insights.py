"""Open-ended findings checked by brute force and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict

from marquee.operators.fragments import BASE_COLUMNS
from marquee.plans import deployment, insights, profiles
from marquee.sources.catalog import CinemaData


def test_recommendations_match_brute_force(spark, sf001):
    d = CinemaData(spark, sf001)
    users = [(r["user_id"], r["user_location"]) for r in d.users().collect() if r["user_location"] is not None]
    tickets = d.tickets().select("user_id", "movie_id", "number_of_tickets").collect()
    locs = defaultdict(list)
    for uid, loc in users:
        locs[uid].append(loc)
    sales = defaultdict(lambda: defaultdict(int))
    seen = defaultdict(set)
    for t in tickets:
        for loc in locs.get(t["user_id"], []):
            sales[loc][t["movie_id"]] += t["number_of_tickets"] or 0
            seen[(t["user_id"], loc)].add(t["movie_id"])
    expected = set()
    for (uid, loc), movies in seen.items():
        ranking = sorted(sales[loc].items(), key=lambda kv: (-kv[1], kv[0]))
        unseen = [m for m, _ in ranking if m not in movies][:5]
        expected |= {(uid, loc, i + 1, m) for i, m in enumerate(unseen)}
    got = {
        (r["user_id"], r["location"], r["rank"], r["movie_id"])
        for r in insights.movie_recommendations_from_tickets(spark, sf001).collect()
    }
    assert got == expected


def test_location_prediction_is_accurate_on_known_users(spark, sf001):
    d = CinemaData(spark, sf001)
    row = insights.prediction_accuracy(d.searches(), d.tickets(), d.users()).first()
    assert row["n_users"] > 100 and row["accuracy"] > 0.9


def test_every_location_gets_one_cluster(spark, sf001):
    got = insights.location_taste_clusters(spark, sf001, k=3).collect()
    locations = [r["location"] for r in got]
    assert len(locations) == len(set(locations)) > 0
    assert all(0 <= r["cluster"] < 3 for r in got)


def test_report_has_every_finding_per_location(spark, sf001):
    rows = insights.search_insights_report(spark, sf001).collect()
    per_loc = defaultdict(set)
    for r in rows:
        per_loc[r["location"]].add(r["finding"])
    assert per_loc and all({"n_searches", "home_share", "top_genre", "tickets"} <= f for f in per_loc.values())


def test_report_holds_the_rows_of_every_job(spark, sf001):
    rows = insights.search_insights_report(spark, sf001).collect()
    jobs = {r["finding"].split(".")[0] for r in rows if "." in r["finding"]}
    # No genre pair is frequent enough in this small drop.
    assert jobs >= {job.__name__ for job, _ in insights.LOCATION_FINDINGS} - {"frequent_genre_pairs"}
    got = {(r["location"], r["value"]) for r in rows if r["finding"] == "never_searched_cities.city"}
    assert got == {tuple(r) for r in profiles.never_searched_cities(spark, sf001).collect()}


def test_derived_layout_has_columns(spark, sf001):
    d = CinemaData(spark, sf001)
    named = {
        facet: {r["location"] for r in profiles.frequent_by_location(d.searches(), d.users(), facet).where("term IS NOT NULL").collect()}
        for facet in ("actors", "director")
    }
    rows = deployment.derive_site_layout(spark, sf001).collect()
    assert rows
    for r in rows:
        assert tuple(r["columns"][: len(BASE_COLUMNS)]) == BASE_COLUMNS
        assert {f for f, found in named.items() if r["site"] in found} <= set(r["columns"][len(BASE_COLUMNS) :]) <= {"actors", "director"}


def test_the_report_decodes_each_export_once(spark, one_user, decoded):
    found = {(r["finding"], r["about"]): r["value"] for r in insights.search_insights_report(spark, one_user).collect()}
    assert decoded == {"clean_searches": 1, "clean_movies": 1, "clean_credits": 1}
    assert found["tickets", None] == "3" and found["search_match_counts.n_answered", None] == "1"
    assert found["genre_share_by_location.share", "Drama"] == "1.0"
