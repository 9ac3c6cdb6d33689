"""Streaming jobs over a data folder.

Each job reads one raw table of the folder as a stream, whether that is a single
file or a folder to which part files are added, runs until every file present has
been processed, and returns the result table it keeps.  Results and progress live
in a workspace folder.  Pass the same ``workspace`` again and the job resumes: only
files that arrived since are processed, and none is lost or counted twice.  Without
one, each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.common import data
from marquee.sources.storage import fresh_name, output_path
from marquee.streaming import jobs


def _workspace(spark: SparkSession, name: str, workspace: str | None) -> tuple[str, str]:
    base = workspace or output_path(spark, fresh_name(name))
    return f"{base}/table", f"{base}/checkpoint"


def stream_clean_searches(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Clean the search log as it arrives, appending to the cleaned searches table."""
    table, checkpoint = _workspace(spark, "stream_clean_searches", workspace)
    raw = jobs.arrivals(spark, data(spark, root).path("searches"), jobs.SEARCHES_TEXT)
    jobs.clean_searches_stream(raw, table, checkpoint)
    return spark.read.parquet(table)


def stream_genre_counts_by_location(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Keep per-location genre mention counts current as searches arrive."""
    table, checkpoint = _workspace(spark, "stream_genre_counts", workspace)
    raw = jobs.arrivals(spark, data(spark, root).path("searches"), jobs.SEARCHES_TEXT)
    jobs.genre_counts_stream(raw, data(spark, root).users(), table, checkpoint)
    return jobs.read_genre_counts(spark, table)


def stream_home_match_rate(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Keep each location's home-city search rate current as searches arrive."""
    table, checkpoint = _workspace(spark, "stream_home_rate", workspace)
    raw = jobs.arrivals(spark, data(spark, root).path("searches"), jobs.SEARCHES_TEXT)
    jobs.home_rate_stream(raw, data(spark, root).users(), table, checkpoint)
    return jobs.read_home_rate(spark, table)


def stream_ticket_crosstab(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Keep tickets per buyer location and cinema city current as purchases arrive."""
    table, checkpoint = _workspace(spark, "stream_ticket_crosstab", workspace)
    tickets = jobs.arrivals(spark, data(spark, root).path("tickets"), jobs.TICKETS_SCHEMA)
    jobs.ticket_crosstab_stream(tickets, data(spark, root).users(), table, checkpoint)
    return jobs.read_ticket_crosstab(spark, table)


def stream_deploy_new_movies(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Append newly arriving catalog movies to the right site fragments."""
    fragments, checkpoint = _workspace(spark, "stream_deploy", workspace)
    raw = jobs.arrivals(spark, data(spark, root).path("movies"), jobs.MOVIES_TEXT)
    jobs.deploy_stream(raw, data(spark, root).credits(), fragments, checkpoint)
    return jobs.read_streamed_fragments(spark, fragments)
