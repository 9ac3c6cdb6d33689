"""Continuous versions of the cleaning, profile and deployment jobs.

Raw exports arrive as files in a landing folder; each job reads them with
Structured Streaming's file source, applies the same expressions as the batch
job, and keeps its result table current.  Progress lives in a checkpoint
folder, so a job that is stopped and started again resumes where it left off:

* appended outputs use the file sink, whose commit log writes each batch's
  files exactly once;
* running totals write each batch's counts to a folder named by its batch id, and a
  replay overwrites that folder; readers sum over the batches.  A batch is
  aggregated per user before it meets the users table, so an account with a tenth
  of all rows is one row per key in the join;
* fragment appends write each batch to a folder named by its batch id, and a
  replay overwrites that folder.

``run`` drives a job to the end of the files present (``availableNow``) and
returns; calling it again later processes only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from marquee.operators import fragments as frag
from marquee.operators.locations import per_location
from marquee.operators.predicates import home_match
from marquee.plans.catalog import join_catalog
from marquee.plans.common import count_by_location, facet_counts
from marquee.plans.domain import CINEMA_CITIES, LOCATION_ALIASES
from marquee.sources.storage import is_file
from marquee.sources.tables import (
    MOVIES_COLUMNS,
    SEARCHES_COLUMNS,
    TICKETS_SCHEMA,
    clean_movies,
    clean_searches,
)

TEXT = T.StringType()
SEARCHES_TEXT = T.StructType([T.StructField(c, TEXT) for c in SEARCHES_COLUMNS])
MOVIES_TEXT = T.StructType([T.StructField(c, TEXT) for c in MOVIES_COLUMNS])


def arrivals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    pattern: str | None = None,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream of rows from files landing in ``landing`` (optionally only those
    whose name matches ``pattern``).  A table that is a single file is read alone."""
    if is_file(spark, landing):
        landing, _, pattern = landing.rpartition("/")
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.load(landing)


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file present now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_counts(raw: DataFrame, shape: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    """Write the counts of each batch of ``raw`` beside those of the batches before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run(raw.writeStream.foreachBatch(write), checkpoint)


def clean_searches_stream(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned searches to the table at ``sink``."""
    run(clean_searches(raw).writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def genre_counts_stream(raw: DataFrame, users: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep genre mention counts per location at ``sink`` current."""
    _keep_counts(raw, lambda batch: facet_counts(clean_searches(batch), users, "genres"), sink, checkpoint)


def read_genre_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``(location, term, n)`` over all batches so far."""
    return spark.read.parquet(sink).groupBy("location", "term").agg(F.sum("n").alias("n"))


def home_rate_stream(raw: DataFrame, users: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep each location's searches and home-city searches at ``sink`` current."""

    def shape(batch: DataFrame) -> DataFrame:
        counts = facet_sets(clean_searches(batch), users)
        match = home_match("location", "cities", LOCATION_ALIASES)
        return counts.groupBy("location").agg(F.sum(F.when(match, F.col("n")).otherwise(0)).alias("n_match"), F.sum("n").alias("n"))

    _keep_counts(raw, shape, sink, checkpoint)


def facet_sets(searches: DataFrame, users: DataFrame) -> DataFrame:
    """``(location, cities, n)``: searches per location and list of wanted cities."""
    return count_by_location(searches, users, ["cities"])


def read_home_rate(spark: SparkSession, sink: str) -> DataFrame:
    """``(location, n_match, n, share)`` over all batches so far."""
    totals = spark.read.parquet(sink).groupBy("location").agg(F.sum("n_match").alias("n_match"), F.sum("n").alias("n"))
    return totals.withColumn("share", F.try_divide(F.col("n_match").cast("double"), F.col("n")))


def ticket_crosstab_stream(tickets: DataFrame, users: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep tickets per buyer location and city at ``sink`` current."""
    total = F.sum("number_of_tickets").alias("total")
    _keep_counts(tickets, lambda batch: per_location(batch, users, ["city"], [(total, F.sum("total").alias("total"))]), sink, checkpoint)


def read_ticket_crosstab(spark: SparkSession, sink: str, domain: Sequence[str] = CINEMA_CITIES) -> DataFrame:
    """``(location, city, total)`` over all batches so far, zero cells included for every location."""
    batches = spark.read.parquet(sink)
    cells = batches.where(F.col("city").isin(*domain)).groupBy("location", "city").agg(F.sum("total").alias("total"))
    cities = F.explode(F.array(*[F.lit(c) for c in domain])).alias("city")
    grid = batches.select("location").distinct().select("location", cities)
    return grid.join(cells, ["location", "city"], "left").select(
        "location", "city", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )


def deploy_stream(
    raw_movies: DataFrame,
    credits: DataFrame,
    root: str,
    checkpoint: str,
    layout: Sequence[frag.Site] = frag.DEFAULT_LAYOUT,
) -> None:
    """Route newly arriving catalog movies into the layout's fragments.

    Each batch is joined to the credits, cut into every fragment, and written
    to ``<fragment>/batch=<id>``; a replayed batch overwrites its own folder.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        catalog = join_catalog(clean_movies(batch), credits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for site in layout:
                for number in frag.fragment_numbers(site):
                    path = f"{frag.fragment_path(root, site, number)}/batch={batch_id}"
                    frag.fragment(catalog, site, number).write.mode("overwrite").parquet(path)
        finally:
            catalog.unpersist()

    run(raw_movies.writeStream.foreachBatch(route), checkpoint)


def read_streamed_fragments(
    spark: SparkSession, root: str, layout: Sequence[frag.Site] = frag.DEFAULT_LAYOUT
) -> DataFrame:
    """``(site, fragment, movie_id)`` of every row appended so far."""
    parts = []
    for site in layout:
        for number in frag.fragment_numbers(site):
            path = frag.fragment_path(root, site, number)
            parts.append(
                spark.read.option("basePath", path)
                .parquet(f"{path}/batch=*")
                .select(F.lit(site.name).alias("site"), F.lit(number).alias("fragment"), "movie_id")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "SEARCHES_TEXT",
    "MOVIES_TEXT",
    "TICKETS_SCHEMA",
    "arrivals",
    "clean_searches_stream",
    "deploy_stream",
    "genre_counts_stream",
    "home_rate_stream",
    "read_genre_counts",
    "read_home_rate",
    "read_streamed_fragments",
    "read_ticket_crosstab",
    "run",
    "ticket_crosstab_stream",
]
