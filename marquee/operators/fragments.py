"""Cut the catalog into per-site fragments, by column and by row.

A layout is configuration: each site keeps the catalog rows released from its
minimum year on (undated rows included) that play in any of its cities, with
the base columns plus the site's extra columns.  Those rows are split in two
by language: fragment 2 holds the movies spoken in English, fragment 1 the
rest (a NULL language list included), so the two are disjoint and together
equal the site's rows.  A site may also get side fragments: a column subset
of every row from a year on, with no city filter.

Each fragment is written as its own dataset, ``root/site=<name>/fragment=<n>``,
because fragments differ in columns.  The catalog is persisted once and every
fragment is a filter and projection of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.predicates import holds, holds_any, in_range

BASE_COLUMNS = (
    "movie_id",
    "genres",
    "production_companies",
    "production_countries",
    "release_year",
    "spoken_languages",
    "cities",
)


@dataclass(frozen=True)
class SideFragment:
    """A column subset of every catalog row from ``min_year`` on (NULL years kept)."""

    fragment: int
    columns: tuple[str, ...]
    min_year: int | None = None


@dataclass(frozen=True)
class Site:
    name: str
    min_year: int | None
    cities: tuple[str, ...]
    extra_columns: tuple[str, ...] = ()
    split_column: str = "spoken_languages"
    split_term: str = "English"
    side_fragments: tuple[SideFragment, ...] = field(default=())

    @property
    def columns(self) -> tuple[str, ...]:
        return BASE_COLUMNS + self.extra_columns


# The deployed layout: minimum release year, cinema cities served, extra columns.
DEFAULT_LAYOUT: tuple[Site, ...] = (
    Site("Bay Hollow", 2010, ("Bay Hollow", "Sea Gate", "Lakemoor"), ("actors", "director")),
    Site("Lakemoor", 1990, ("Lakemoor", "Bay Hollow"), ("actors",)),
    Site(
        "Stone Hill",
        1990,
        ("Sea Gate", "Stone Hill"),
        ("actors",),
        side_fragments=(SideFragment(3, ("movie_id", "director"), 1990),),
    ),
    Site("Coral Point", 1990, ("Coral Point",)),
    Site("Sea Gate", 2010, ("Sea Gate", "Stone Hill"), ("actors",)),
)


def site_by_name(name: str, layout: Sequence[Site] = DEFAULT_LAYOUT) -> Site:
    for site in layout:
        if site.name == name:
            return site
    raise ValueError(f"no site named {name!r} in the layout")


def in_site(site: Site) -> Column:
    """Row rule of a site: year from the minimum on (NULL kept), any city served."""
    return in_range("release_year", lo=site.min_year, keep_null=True) & holds_any(
        "cities", site.cities
    )


def fragment_label(site: Site) -> Column:
    """2 when the split list holds the split term, else 1."""
    return F.when(holds(site.split_column, site.split_term), F.lit(2)).otherwise(F.lit(1))


def site_rows(catalog: DataFrame, site: Site) -> DataFrame:
    """The catalog rows a site stores in fragments 1 and 2, all columns."""
    return catalog.where(in_site(site))


def fragment(catalog: DataFrame, site: Site, number: int) -> DataFrame:
    """Rows and columns of one fragment of a site."""
    for side in site.side_fragments:
        if side.fragment == number:
            rows = catalog.where(in_range("release_year", lo=side.min_year, keep_null=True))
            return rows.select(*side.columns)
    if number not in (1, 2):
        raise ValueError(f"site {site.name!r} has no fragment {number}")
    rows = site_rows(catalog, site).where(fragment_label(site) == F.lit(number))
    return rows.select(*site.columns)


def fragment_numbers(site: Site) -> list[int]:
    return [1, 2] + [s.fragment for s in site.side_fragments]


def fragment_path(root: str, site: Site, number: int) -> str:
    return f"{root.rstrip('/')}/site={site.name}/fragment={number}"


def placements(catalog: DataFrame, layout: Sequence[Site] = DEFAULT_LAYOUT) -> DataFrame:
    """``(site, fragment, movie_id)`` for every stored row, computed in one pass.

    Each catalog row lists the fragments it belongs to and is exploded over
    them, so all sites are routed by one scan of the catalog.
    """
    routes = []
    for site in layout:
        routes.append(
            F.when(
                in_site(site),
                F.struct(F.lit(site.name).alias("site"), fragment_label(site).alias("fragment")),
            )
        )
        for side in site.side_fragments:
            routes.append(
                F.when(
                    in_range("release_year", lo=side.min_year, keep_null=True),
                    F.struct(F.lit(site.name).alias("site"), F.lit(side.fragment).alias("fragment")),
                )
            )
    routed = catalog.select("movie_id", F.filter(F.array(*routes), lambda r: r.isNotNull()).alias("r"))
    return routed.select(F.inline("r"), "movie_id")


def _write_fragment(catalog: DataFrame, site: Site, number: int, root: str, mode: str) -> str:
    path = fragment_path(root, site, number)
    fragment(catalog, site, number).write.mode(mode).parquet(path)
    return path


def write_site(catalog: DataFrame, site: Site, root: str, mode: str = "errorifexists") -> list[tuple[int, str]]:
    """Write every fragment of one site, each as its own Parquet dataset.

    ``mode`` is the writer's save mode: by default an existing target fails
    the job, ``overwrite`` replaces it.  An empty fragment is still written, as a
    dataset with its schema.
    """
    return [(number, _write_fragment(catalog, site, number, root, mode)) for number in fragment_numbers(site)]


def deploy(
    catalog: DataFrame,
    root: str,
    layout: Sequence[Site] = DEFAULT_LAYOUT,
    mode: str = "errorifexists",
    parallel_writes: int = 4,
) -> list[tuple[str, int, str]]:
    """Write all fragments of the given sites from one persisted catalog.

    Fragment writes are independent jobs; up to ``parallel_writes`` of them
    are submitted at once so the cluster works on several small writes
    together instead of idling between them.
    """
    cached = catalog.persist(StorageLevel.MEMORY_AND_DISK)
    targets = [(site, number) for site in layout for number in fragment_numbers(site)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            futures = [
                pool.submit(_write_fragment, cached, site, number, root, mode)
                for site, number in targets
            ]
            paths = [f.result() for f in futures]
        return [(site.name, number, path) for (site, number), path in zip(targets, paths)]
    finally:
        cached.unpersist()


def read_fragments(spark: SparkSession, written: Sequence[tuple[str, int, str]]) -> DataFrame:
    """``(site, fragment, movie_id)`` of every row read back from written fragments."""
    parts = [
        spark.read.parquet(path).select(
            F.lit(site).alias("site"), F.lit(number).alias("fragment"), "movie_id"
        )
        for site, number, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_columns(spark: SparkSession, written: Sequence[tuple[str, int, str]], columns: Sequence[str]) -> DataFrame:
    """``(site, fragment, movie_id, *columns)`` of every stored row; NULL where a fragment lacks the column.

    A column that no fragment has must be a list.
    """
    out = None
    for site, number, path in written:
        rows = spark.read.parquet(path)
        kept = [c for c in columns if c in rows.columns]
        part = rows.select(F.lit(site).alias("site"), F.lit(number).alias("fragment"), "movie_id", *kept)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    unstored = {c: F.lit(None).cast("array<string>") for c in columns if c not in out.columns}
    return out.withColumns(unstored).select("site", "fragment", "movie_id", *columns)


def audit(
    catalog: DataFrame, written: Sequence[tuple[str, int, str]], layout: Sequence[Site] = DEFAULT_LAYOUT
) -> DataFrame:
    """Per site: rows it should store, rows of each written fragment, rows that both hold.

    The site's rows are counted in the catalog, the fragments' rows in what was
    written, so a lost, doubled or misplaced row shows.
    """
    counts = catalog.agg(*[F.count_if(in_site(site)).alias(f"s{i}") for i, site in enumerate(layout)])
    sites = F.array(*[F.struct(F.lit(site.name).alias("site"), F.col(f"s{i}").alias("n_site")) for i, site in enumerate(layout)])
    columns = sorted({c for site in layout for c in site.columns} - {"movie_id"})
    rows = read_columns(catalog.sparkSession, [w for w in written if w[1] in (1, 2)], columns)
    numbers = {f"n_frag{k}": F.count_if(F.col("fragment") == k).alias(f"n_frag{k}") for k in (1, 2)}
    found = (
        rows.groupBy("site", "movie_id", *columns).agg(*numbers.values())
        .groupBy("site").agg(*[F.sum(c).alias(c) for c in numbers], F.sum(F.least(*numbers)).alias("n_overlap"))
    )
    out = counts.select(F.inline(sites)).join(found, "site", "left").fillna(0, [*numbers, "n_overlap"])
    complete = (F.col("n_frag1") + F.col("n_frag2") == F.col("n_site")) & (F.col("n_overlap") == 0)
    return out.select("site", "n_site", *numbers, "n_overlap", complete.alias("complete"))


def unplaced(catalog: DataFrame, layout: Sequence[Site] = DEFAULT_LAYOUT, old_before: int = 1990) -> DataFrame:
    """Movies stored by no site in fragments 1 or 2, with the reason why."""
    placed = F.lit(False)
    for site in layout:
        placed = placed | in_site(site)
    per_movie = (
        catalog.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.bool_or(placed).alias("placed"), F.min("release_year").alias("release_year"))
        .where(~F.col("placed"))
    )
    reason = F.when(F.col("release_year") < old_before, F.lit("too_old")).otherwise(F.lit("no_city"))
    return per_movie.select("movie_id", "release_year", reason.alias("reason"))
