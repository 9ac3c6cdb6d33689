"""Jobs whose result SQL cannot state directly, checked against brute force,
exact counts, or a round trip."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from conftest import data_dir
from oracle import duck_rows, reference_sql
from pyspark.sql import functions as F

from marquee.functions.literals import decode_list
from marquee.operators import fragments as frag
from marquee.operators.graph import components, star_edges
from marquee.plans import catalog, deployment, people, sketches
from marquee.sources.catalog import CinemaData


def union_find_components(groups):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        names = [n for n in (g or []) if n]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_components_small_graph(spark):
    # Made-up casts: a chain, a repeated row, NULLs and empty names.
    rows = [(["b", "a"],), (["c", "b"],), (["c", "b"],), (["x"],), (None,), ([],), (["", None, "y", "z"],), (["d", "c"],)]
    df = spark.createDataFrame(rows, "actors array<string>")
    got = {r["member"]: r["component"] for r in components(star_edges(df, "actors")).collect()}
    expected = union_find_components([r[0] for r in rows])
    assert got == {k: v[0] for k, v in expected.items()}


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
def test_actor_costar_components_matches_union_find(spark, drop):
    folder = data_dir(drop)
    credits = CinemaData(spark, folder).credits().select("actors").collect()
    expected = union_find_components([r["actors"] for r in credits])
    got = {r["actor"]: (r["component"], r["component_size"]) for r in people.actor_costar_components(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
def test_approx_distinct_actors_within_tolerance(spark, drop):
    folder = data_dir(drop)
    exact = dict(
        duck_rows(
            folder,
            reference_sql("searches_per_location").split("\nSELECT location, count(*)")[0]
            + "\nSELECT location, count(DISTINCT a) FILTER (WHERE a IS NOT NULL AND a <> '') "
            "FROM (SELECT location, unnest(CASE WHEN len(actors) > 0 THEN actors ELSE [NULL] END) AS a FROM s) GROUP BY location",
        )
    )
    got = {r["location"]: r["n_actors_est"] for r in sketches.approx_distinct_actors_by_location(spark, folder).collect()}
    assert set(got) == set(exact)
    for loc, n in exact.items():
        if n == 0:
            assert got[loc] == 0
        else:
            assert abs(got[loc] - n) <= 0.05 * n, (loc, got[loc], n)


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
def test_approx_top_actors_rules(spark, drop):
    folder = data_dir(drop)
    base = reference_sql("searches_per_location").split("\nSELECT location, count(*)")[0]
    exact = duck_rows(
        folder,
        base + "\nSELECT location, a, count(*) FROM (SELECT location, unnest(actors) AS a FROM s) WHERE a IS NOT NULL GROUP BY 1, 2",
    )
    per_loc = Counter()
    counts = {}
    for loc, a, n in exact:
        per_loc[loc] += n
        counts[(loc, a)] = n
    got = {(r["location"], r["actor"]): r["n_est"] for r in sketches.approx_top_actors(spark, folder).collect()}
    for (loc, a), n in counts.items():
        m = per_loc[loc]
        if n >= 0.01 * m:
            assert (loc, a) in got
        if n < 0.005 * m:
            assert (loc, a) not in got
    for (loc, a), n_est in got.items():
        assert abs(n_est - counts[(loc, a)]) <= 0.005 * per_loc[loc]


def test_approx_ticket_quantiles_ranks(spark, sf001):
    base = reference_sql("searches_per_location").split("), s AS (")[0] + ")"
    sums = duck_rows(
        sf001,
        base
        + "\n, p AS (SELECT DISTINCT user_id, user_location FROM c_users WHERE user_location IS NOT NULL)"
        "\n, b AS (SELECT user_id, coalesce(sum(number_of_tickets), 0) AS t FROM c_tickets GROUP BY user_id)"
        "\nSELECT p.user_location, b.t FROM b JOIN p USING (user_id)",
    )
    by_loc = {}
    for loc, t in sums:
        by_loc.setdefault(loc, []).append(t)
    got = {r["location"]: r for r in sketches.approx_ticket_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_loc)
    for loc, values in by_loc.items():
        values.sort()
        n = len(values)
        assert got[loc]["n_buyers"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[loc][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (loc, col, v)


def test_export_catalog_round_trip(spark, sf001):
    exported = catalog.export_catalog_csv(spark, sf001)
    cols = ["genres", "production_companies", "production_countries", "spoken_languages", "cities", "actors", "director"]
    decoded = exported.select("movie_id", "release_year", *[decode_list(c).alias(c) for c in cols])
    original = catalog.build_catalog(spark, sf001).select("movie_id", "release_year", *cols)
    assert sorted(repr(tuple(r)) for r in decoded.collect()) == sorted(repr(tuple(r)) for r in original.collect())


def test_deploy_refuses_to_overwrite_unless_asked(spark, sf001, scratch):
    cat = catalog.build_catalog(spark, sf001)
    root = os.path.join(scratch, "deploy-modes")
    site = [frag.site_by_name("Coral Point")]
    first = deployment.deploy_catalog(cat, root, site).count()
    with pytest.raises(Exception):
        deployment.deploy_catalog(cat, root, site)
    assert deployment.deploy_catalog(cat, root, site, mode="overwrite").count() == first


def test_empty_fragment_is_still_written(spark, sf001, scratch):
    cat = catalog.build_catalog(spark, sf001)
    nowhere = frag.Site("Nowhere", 1990, ("No Such City",), ("actors",))
    root = os.path.join(scratch, "deploy-empty")
    assert deployment.deploy_catalog(cat, root, [nowhere]).count() == 0
    for n in (1, 2):
        back = spark.read.parquet(frag.fragment_path(root, nowhere, n))
        assert back.count() == 0 and "actors" in back.columns


def test_fragments_partition_each_site(spark, sf001):
    cat = catalog.build_catalog(spark, sf001)
    placed = frag.placements(cat).where(F.col("fragment") < 3)
    for site in frag.DEFAULT_LAYOUT:
        rows = frag.site_rows(cat, site).count()
        assert placed.where(F.col("site") == site.name).count() == rows
    audit = {r["site"]: r for r in deployment.fragment_audit(spark, sf001).collect()}
    assert all(r["complete"] and r["n_overlap"] == 0 for r in audit.values())
