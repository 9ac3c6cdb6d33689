"""Plan what each site stores: the movies that carry its sales, and rules from current searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import fragments as frag
from marquee.operators.fragments import BASE_COLUMNS, DEFAULT_LAYOUT, SideFragment, Site
from marquee.operators.locations import per_location
from marquee.operators.predicates import holds, list_size
from marquee.operators.ranking import running_totals
from marquee.plans.catalog import join_catalog
from marquee.plans.cleaning import clean_all
from marquee.plans.common import data
from marquee.plans.domain import CINEMA_CITIES, LOCATION_ALIASES
from marquee.sources.sinks import write_table
from marquee.sources.storage import fresh_name, output_path
from marquee.sources.tables import CREDIT_LIST_COLUMNS


def site_storage(tickets: DataFrame, catalog: DataFrame, percent: int = 90, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """``(site, rank, movie_id, tickets, stored)``: the fewest movies with ``percent`` of each site's sales."""
    sold = tickets.where(F.col("city").isin(*[s.name for s in layout])).groupBy(F.col("city").alias("site"), "movie_id")
    sold = sold.agg(F.coalesce(F.sum("number_of_tickets"), F.lit(0)).alias("tickets")).join(catalog.select("movie_id").distinct(), "movie_id", "left_semi")
    ranked = running_totals(sold, ["site"], [F.col("tickets").desc(), F.col("movie_id")], "tickets")
    totals = ranked.groupBy("site").agg(F.sum("tickets").alias("total")).where("total > 0")
    kept = ranked.join(totals, "site").where(F.col("before") * 100 < F.col("total") * percent)
    stored = frag.placements(catalog, layout).where("fragment IN (1, 2)").select("site", "movie_id").distinct().withColumn("stored", F.lit(True))
    return kept.join(stored, ["site", "movie_id"], "left").select(
        "site", F.col("rank").cast("long").alias("rank"), "movie_id", "tickets", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def plan_site_storage(spark: SparkSession, root: str, percent: int = 90) -> DataFrame:
    """The movies each site needs for most of its sales, and whether the layout stores them there."""
    d = data(spark, root)
    return site_storage(d.tickets(), join_catalog(d.movies(), d.credits()), percent)


def derived_rules(searches: DataFrame, users: DataFrame, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """``(site, n, min_year, cities, actors, director)`` that the searches of each site's locations call for.

    A site stores actors or directors if a tenth of the searches ask for some.  A site
    without searches has a row with ``n`` 0 and nothing else.
    """
    counts = {"n": F.count("*"), **{c: F.count_if(list_size(c) > 0) for c in CREDIT_LIST_COLUMNS}}
    counts |= {f"city{k}": F.count_if(holds("cities", c)) for k, c in enumerate(CINEMA_CITIES)}
    aggregates = [(v.alias(k), F.sum(k).alias(k)) for k, v in counts.items()] + [(F.min("from_year").alias("min_year"), F.min("min_year").alias("min_year"))]
    aliases = F.create_map(*[F.lit(x) for kv in LOCATION_ALIASES.items() for x in kv])
    site = F.coalesce(F.try_element_at(aliases, F.col("location")), F.col("location")).alias("site")
    found = per_location(searches, users, [], aggregates).groupBy(site).agg(F.min("min_year").alias("min_year"), *[F.sum(k).alias(k) for k in counts])
    cities = F.array_compact(F.array(*[F.when(F.col(f"city{k}") > 0, F.lit(c)) for k, c in enumerate(CINEMA_CITIES)]))
    sites = searches.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s.name) for s in layout])).alias("site"))
    asked = [(F.col(c) * 10 >= F.col("n")).alias(c) for c in CREDIT_LIST_COLUMNS]
    return sites.join(found, "site", "left").select("site", F.coalesce("n", F.lit(0)).alias("n"), "min_year", F.when(F.col("n") > 0, F.array_sort(cities)).alias("cities"), *asked)


def layout_diff(rules: DataFrame, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """``(site, rule, deployed, derived, same)``: one row per site and rule, both sides as text."""
    deployed = F.create_map(
        *[
            F.lit(x)
            for s in layout
            for rule, text in (
                ("min_year", str(s.min_year)),
                ("cities", ", ".join(sorted(s.cities))),
                *((c, str(c in s.extra_columns).lower()) for c in CREDIT_LIST_COLUMNS),
            )
            for x in (f"{s.name}/{rule}", text)
        ]
    )
    texts = {"min_year": F.col("min_year").cast("string"), "cities": F.array_join("cities", ", "), **{c: F.col(c).cast("string") for c in CREDIT_LIST_COLUMNS}}
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), text.alias("derived")) for rule, text in texts.items()])
    both = rules.select("site", F.inline(rows)).withColumn("deployed", deployed[F.concat("site", F.lit("/"), "rule")])
    return both.select("site", "rule", "deployed", "derived", F.coalesce(F.col("deployed") == F.col("derived"), F.lit(False)).alias("same"))


def site_layout_diff(spark: SparkSession, root: str) -> DataFrame:
    """Where the deployed layout differs from the one that current searches call for."""
    d = data(spark, root)
    return layout_diff(derived_rules(d.searches(), d.users()))


def layout_from_rules(rules: DataFrame, layout: Sequence[Site] = DEFAULT_LAYOUT) -> tuple[Site, ...]:
    """A layout with the derived rules; side fragments stay, with the derived year.  The rules are one row per site."""
    found = {r.site: r for r in rules.collect()}
    sites = []
    for site in layout:
        own = found[site.name]
        extra = tuple(c for c in CREDIT_LIST_COLUMNS if own[c])
        sides = tuple(SideFragment(s.fragment, s.columns, own.min_year) for s in site.side_fragments)
        sites.append(Site(site.name, own.min_year, tuple(own.cities or ()), extra, side_fragments=sides))
    return tuple(sites)


def design_and_deploy(spark: SparkSession, root: str, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Clean the exports, derive each site's rules, deploy by them and return the stored rows.

    Everything is written under ``target``: the cleaned tables, the rules and the sites.
    """
    target = target or output_path(spark, fresh_name("design"))
    d = clean_all(spark, root, f"{target}/clean")
    write_table(derived_rules(d.searches(), d.users()), f"{target}/rules", mode)
    rules = spark.read.parquet(f"{target}/rules")
    layout = layout_from_rules(rules)
    idle = {r.site for r in rules.where("n = 0").collect()}
    catalog = join_catalog(d.movies(), d.credits())
    written = frag.deploy(catalog, f"{target}/sites", [s for s in layout if s.name not in idle], mode)
    if idle:
        written += frag.deploy(catalog.limit(0), f"{target}/sites", [s for s in layout if s.name in idle], mode)
    return frag.read_columns(spark, written, CREDIT_LIST_COLUMNS)


def gathered(stored: DataFrame, lists: Sequence[str]) -> DataFrame:
    """One row per movie from ``(site, fragment, movie_id, release_year, *lists)`` of all stored rows."""
    names = {c: F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(c))))) for c in lists}
    sites = F.array_sort(F.collect_set(F.when(F.col("fragment").isin(1, 2), F.col("site"))))
    return stored.groupBy("movie_id").agg(
        sites.alias("sites"), F.min("release_year").alias("release_year"), *[F.when(F.count(c) > 0, v).alias(c) for c, v in names.items()]
    )


def gather_movies_from_sites(spark: SparkSession, root: str) -> DataFrame:
    """Deploy the layout, then put each movie's record together from what the sites store."""
    d = data(spark, root)
    written = frag.deploy(join_catalog(d.movies(), d.credits()), output_path(spark, fresh_name("deploy")))
    lists = [c for c in (*BASE_COLUMNS, *CREDIT_LIST_COLUMNS) if c not in ("movie_id", "release_year")]
    return gathered(frag.read_columns(spark, written, ["release_year", *lists]), lists)
