"""Updating written sites, restoring stripped terms, and raw exports as CSV."""

from __future__ import annotations

import pytest
from conftest import data_dir
from oracle import assert_same_bag
from pyspark.sql import functions as F

from marquee.operators import fragments as frag
from marquee.operators import spelling
from marquee.operators.spelling import restored_rows, spelling_index, strip_terms, term_restorations
from marquee.operators.updates import row_changes, update_sites
from marquee.plans import deployment, planning
from marquee.plans.catalog import build_catalog
from marquee.sources.catalog import CinemaData
from marquee.sources.sinks import write_csv
from marquee.sources.storage import delete_own_path

SITES = [frag.site_by_name("Stone Hill"), frag.site_by_name("Coral Point")]


def test_rows_are_compared_as_bags(spark):
    old = spark.createDataFrame([(1, ["a", "b"]), (2, None), (3, ["x"]), (3, ["x"]), (4, ["y"]), (5, ["z"])], "movie_id long, genres array<string>")
    new = spark.createDataFrame([(1, ["b", "a"]), (2, []), (3, ["x"]), (4, ["y"]), (6, None)], "movie_id long, genres array<string>")
    got = {r.movie_id: r.change for r in row_changes(old, new).collect()}
    assert got == {1: "changed", 2: "changed", 3: "changed", 5: "removed", 6: "added"}


def test_an_update_leaves_equal_fragments_alone(spark, sf001, scratch):
    catalog, root = build_catalog(spark, sf001), f"{scratch}/updated"
    frag.deploy(catalog, root, SITES)
    assert update_sites(catalog, root, SITES).count() == 0
    fewer = catalog.where("movie_id % 2 = 0 OR NOT coalesce(array_contains(cities, 'Coral Point'), false)")
    changes = update_sites(fewer, root, SITES)
    assert changes.where("site = 'Coral Point'").count() > 0 and changes.where("change <> 'removed'").count() == 0
    assert update_sites(fewer, root, SITES).count() == 0


def test_a_stopped_deployment_of_another_catalog_is_replaced(spark, sf001, scratch):
    catalog, root = build_catalog(spark, sf001), f"{scratch}/stopped"
    frag.deploy(catalog.where("movie_id % 3 > 0"), root, SITES)
    delete_own_path(spark, f"{frag.fragment_path(root, SITES[0], 1)}/_SUCCESS")
    got = deployment.resume_deploy(catalog, root, SITES)
    assert_same_bag(got.collect(), frag.placements(catalog, SITES).collect())


def test_stripped_terms_get_their_spelling_back(spark):
    names = [("actors", "Pat O'Neil"), ("actors", "Al Bo"), ("actors", "A lBo"), ("genres", "Drama")]
    index = spelling_index(spark.createDataFrame(names, "facet string, name string"))
    rows = [(1, ["Pat O'Neil", "Al Bo", "No One", None], ["Drama"]), (1, [], None), (None, ["Drama"], [""]), (1, [], None)]
    stripped = strip_terms(spark.createDataFrame(rows, "user_id long, actors array<string>, genres array<string>"), ["actors", "genres"])
    back = restored_rows(stripped, ["actors", "genres"], index)
    assert_same_bag(back.collect(), [(1, ["Pat O'Neil", "A lBo", "NoOne", None], ["Drama"]), (1, [], None), (None, ["Drama"], [""]), (1, [], None)])
    terms = term_restorations(stripped, ["actors", "genres"], index).collect()
    assert ("actors", "NoOne", None, 1) in terms and ("genres", "Drama", "Drama", 1) in terms and len(terms) == 5


def test_terms_are_restored_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 2)
    names = spark.createDataFrame([("actors", f"Al Bo {k}") for k in range(0, 9, 2)], "facet string, name string")
    rows = [(k, None if k == 3 else [f"AlBo{k}", None, "AlBo4"]) for k in range(9)]
    back, terms = spelling.restore_terms(spark.createDataFrame(rows, "id long, actors array<string>").coalesce(1), ["actors"], spelling_index(names))
    assert dict(back.collect()) == {k: None if k == 3 else [f"AlBo{k}" if k % 2 else f"Al Bo {k}", None, "Al Bo 4"] for k in range(9)}
    assert ("actors", "AlBo4", "Al Bo 4", 9) in terms.collect() and terms.count() == 8


def test_designing_sites_decodes_each_export_once(spark, one_user, decoded, scratch):
    stored = planning.design_and_deploy(spark, one_user, f"{scratch}/designed").collect()
    assert decoded == {"clean_searches": 1, "clean_movies": 1, "clean_credits": 1}
    assert [tuple(r) for r in stored] == [("Sea Gate", 2, 7, None, ["Ada Moss"])]


def test_an_audit_sees_a_row_written_twice(spark, sf001, scratch):
    catalog, site = build_catalog(spark, sf001), SITES[1:]
    written = frag.deploy(catalog, f"{scratch}/audited", site)
    assert frag.audit(catalog, written, site).first()["complete"]
    frag.fragment(catalog, site[0], 1).limit(1).write.mode("append").parquet(frag.fragment_path(f"{scratch}/audited", site[0], 2))
    bad = frag.audit(catalog, written, site).first()
    assert not bad["complete"] and bad["n_overlap"] == 1


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
def test_csv_exports_load_like_parquet(spark, scratch, drop):
    parquet = CinemaData(spark, data_dir(drop))
    raw = {name: spark.read.parquet(parquet.path(name)) for name in ("users", "tickets", "movies", "searches", "credits_1", "credits_2")}
    for name, table in raw.items():
        # CSV has no empty text beside a missing one.
        write_csv(table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else c for c, t in table.dtypes]), f"{scratch}/{drop}-csv/{name}.csv")
    csv = CinemaData(spark, f"{scratch}/{drop}-csv", "csv")
    for name in ("users", "tickets", "searches", "credits", "movies"):
        free_text = ("overview", "tagline", "title", "user_location", "city")
        columns = [F.nullif(F.col(c), F.lit("")).alias(c) if c in free_text else F.col(c) for c in getattr(parquet, name)().columns]
        assert_same_bag(getattr(csv, name)().select(*columns).collect(), getattr(parquet, name)().select(*columns).collect())
