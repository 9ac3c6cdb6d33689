"""Deploying the site layout: writing fragments, auditing and resuming.

``deploy_layout`` writes the eleven fragments of the default layout and
returns ``(site, fragment, movie_id)`` read back from what was written.
Writes go under the session's output folder; each run of these jobs takes a
folder of its own, and ``overwrite`` must be asked for to replace a target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import fragments as frag
from marquee.operators.fragments import DEFAULT_LAYOUT, Site
from marquee.operators.updates import update_sites
from marquee.plans.catalog import catalog_of
from marquee.plans.common import data
from marquee.plans.domain import LOCATION_ALIASES
from marquee.plans.profiles import earliest_years, frequent_by_location, searched_cities
from marquee.sources.storage import fresh_name, output_path


def deploy_catalog(
    catalog: DataFrame,
    root: str,
    layout: Sequence[Site] = DEFAULT_LAYOUT,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write every fragment of ``layout`` under ``root``; return the rows read back."""
    written = frag.deploy(catalog, root, layout, mode)
    return frag.read_fragments(catalog.sparkSession, written)


def resume_deploy(
    catalog: DataFrame, root: str, layout: Sequence[Site] = DEFAULT_LAYOUT
) -> DataFrame:
    """Finish a deployment that may have stopped part way.

    Finished fragments that hold the rows of ``catalog`` are kept.  Partial ones, missing
    ones and those of another catalog are written whole, so the rows read back equal a
    clean deployment's.
    """
    update_sites(catalog, root, layout)
    every = [(s.name, n, frag.fragment_path(root, s, n)) for s in layout for n in frag.fragment_numbers(s)]
    return frag.read_fragments(catalog.sparkSession, every)


def deploy_layout(spark: SparkSession, root: str) -> DataFrame:
    """Cut the catalog into the layout's fragments and write each one."""
    target = output_path(spark, fresh_name("deploy"))
    return deploy_catalog(catalog_of(spark, root), target)


def deploy_site(spark: SparkSession, root: str, site: str = "Stone Hill") -> DataFrame:
    """Write the fragments of one named site only."""
    target = output_path(spark, fresh_name("deploy"))
    chosen = [frag.site_by_name(site)]
    return deploy_catalog(catalog_of(spark, root), target, chosen)


def fragment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deploy the layout and count per site: are its fragments disjoint, and do they hold all its rows?"""
    catalog = catalog_of(spark, root)
    return frag.audit(catalog, frag.deploy(catalog, output_path(spark, fresh_name("deploy"))))


def unplaced_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies stored by no site in fragments 1 or 2, with the reason."""
    return frag.unplaced(catalog_of(spark, root))


def placements(spark: SparkSession, root: str) -> DataFrame:
    """``(site, fragment, movie_id)`` of the layout, routed in one catalog scan."""
    return frag.placements(catalog_of(spark, root))


def site_ticket_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each site city's tickets whose movie its own fragments 1-2 store.

    Tickets are summed per (city, movie) before the join, so the blockbuster
    and the number of purchase lines never reach it.
    """
    d = data(spark, root)
    stored = (
        frag.placements(catalog_of(spark, root))
        .where(F.col("fragment").isin(1, 2))
        .select(F.col("site").alias("city"), "movie_id", F.lit(True).alias("stored"))
        .distinct()
    )
    sites = [s.name for s in DEFAULT_LAYOUT]
    sales = (
        d.tickets()
        .where(F.col("city").isin(*sites))
        .groupBy("city", "movie_id")
        .agg(F.sum("number_of_tickets").alias("tickets"))
    )
    joined = sales.join(stored, ["city", "movie_id"], "left")
    per_city = joined.groupBy("city").agg(
        F.sum("tickets").alias("tickets"),
        F.sum(F.when(F.col("stored"), F.col("tickets"))).alias("stored"),
    )
    grid = spark.createDataFrame([(s,) for s in sites], "site string")
    out = grid.join(per_city.withColumnRenamed("city", "site"), "site", "left")
    tickets = F.coalesce("tickets", F.lit(0)).cast("bigint")
    stored_n = F.coalesce("stored", F.lit(0)).cast("bigint")
    return out.select(
        "site",
        tickets.alias("tickets"),
        stored_n.alias("stored"),
        F.try_divide(stored_n.cast("double"), tickets).alias("share"),
    )


def derive_layout(
    searches: DataFrame,
    users: DataFrame,
    sites: Sequence[str],
    aliases: dict[str, str] = LOCATION_ALIASES,
) -> DataFrame:
    """Propose each site's year bound, city set and columns from the search profile.

    A site serves its own location and the locations aliased to it.  Its year
    bound is the earliest start year those locations search for, and its city
    set is every cinema city they search.  Its columns are those every site has,
    and the actors or the director where these locations often search for one by
    name.  The result is a small table to review before it becomes a layout.
    """
    served = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]), F.col("location")),
        F.col("location"),
    )
    years = earliest_years(searches, users).select(served.alias("site"), "min_year")
    cities = searched_cities(searches, users).select(served.alias("site"), F.explode("cities").alias("city"))
    cities = cities.where(F.col("city").isin(*sites))
    named = [
        frequent_by_location(searches, users, facet)
        .where(F.col("term").isNotNull())
        .select(served.alias("site"), F.lit(facet).alias("facet"))
        for facet in ("actors", "director")
    ]
    extra = named[0].unionByName(named[1]).groupBy("site").agg(F.array_sort(F.collect_set("facet")).alias("extra"))
    base = F.array(*[F.lit(c) for c in frag.BASE_COLUMNS])
    by_site = (
        years.groupBy("site").agg(F.min("min_year").alias("min_year"))
        .join(cities.groupBy("site").agg(F.array_sort(F.collect_set("city")).alias("cities")), "site", "left")
        .join(extra, "site", "left")
        .select("site", "min_year", "cities", F.concat(base, F.coalesce("extra", F.array().cast("array<string>"))).alias("columns"))
    )
    return by_site.where(F.col("site").isin(*sites))


def derive_site_layout(spark: SparkSession, root: str) -> DataFrame:
    """Each site's proposed year bound, city set and columns, from the search findings."""
    d = data(spark, root)
    return derive_layout(d.searches(), d.users(), [s.name for s in DEFAULT_LAYOUT])
