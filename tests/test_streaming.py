"""Streaming jobs give the batch result whatever the batch boundaries and
however often they are stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same_bag
from pyspark.sql import functions as F

from marquee.operators import fragments as frag
from marquee.plans import catalog, cleaning, profiles
from marquee.sources.catalog import CinemaData
from marquee.streaming import jobs


def land_in_parts(df, landing, name, parts=3):
    """Write ``df`` into ``landing`` as ``parts`` files arriving one by one."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        staging = os.path.join(landing, f"_staging_{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        (part_file,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        target = os.path.join(landing, f"{name}-{i}.parquet")
        paths.append((os.path.join(staging, part_file), target))
    return paths


def arrive(pair):
    os.rename(*pair)


def test_clean_searches_survives_restart(spark, sf001):
    d = CinemaData(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-clean-")
    landing = os.path.join(work, "landing")
    files = land_in_parts(d.raw_searches(), landing, "searches")
    sink, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    arrive(files[0])
    raw = jobs.arrivals(spark, landing, jobs.SEARCHES_TEXT, "searches-*.parquet", files_per_batch=1)
    jobs.clean_searches_stream(raw, sink, ckpt)
    for f in files[1:]:
        arrive(f)
    # Restart twice: the second restart finds nothing new and adds nothing.
    raw = jobs.arrivals(spark, landing, jobs.SEARCHES_TEXT, "searches-*.parquet", files_per_batch=1)
    jobs.clean_searches_stream(raw, sink, ckpt)
    jobs.clean_searches_stream(raw, sink, ckpt)
    assert_same_bag(spark.read.parquet(sink).collect(), d.searches().collect())


def test_genre_counts_and_home_rate_survive_restart(spark, sf001):
    d = CinemaData(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-counts-")
    landing = os.path.join(work, "landing")
    files = land_in_parts(d.raw_searches(), landing, "searches")
    arrive(files[0])
    for f in files[1:]:
        raw = jobs.arrivals(spark, landing, jobs.SEARCHES_TEXT, "searches-*.parquet", files_per_batch=1)
        jobs.genre_counts_stream(raw, d.users(), os.path.join(work, "genres"), os.path.join(work, "ck1"))
        jobs.home_rate_stream(raw, d.users(), os.path.join(work, "home"), os.path.join(work, "ck2"))
        arrive(f)
    raw = jobs.arrivals(spark, landing, jobs.SEARCHES_TEXT, "searches-*.parquet", files_per_batch=1)
    jobs.genre_counts_stream(raw, d.users(), os.path.join(work, "genres"), os.path.join(work, "ck1"))
    jobs.home_rate_stream(raw, d.users(), os.path.join(work, "home"), os.path.join(work, "ck2"))
    assert_same_bag(
        jobs.read_genre_counts(spark, os.path.join(work, "genres")).collect(),
        profiles.facet_term_counts(spark, sf001, "genres").collect(),
    )
    assert_same_bag(
        jobs.read_home_rate(spark, os.path.join(work, "home")).select("location", "n_match", "n", "share").collect(),
        profiles.home_city_search_rate(spark, sf001).collect(),
    )


def test_streamed_deployment_equals_batch_layout(spark, sf001):
    d = CinemaData(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-deploy-")
    landing = os.path.join(work, "landing")
    files = land_in_parts(d.raw_movies(), landing, "movies")
    root, ckpt = os.path.join(work, "fragments"), os.path.join(work, "ck")
    arrive(files[0])
    raw = jobs.arrivals(spark, landing, jobs.MOVIES_TEXT, "movies-*.parquet", files_per_batch=1)
    jobs.deploy_stream(raw, d.credits(), root, ckpt)
    for f in files[1:]:
        arrive(f)
    jobs.deploy_stream(raw, d.credits(), root, ckpt)
    got = jobs.read_streamed_fragments(spark, root).collect()
    expected = frag.placements(catalog.build_catalog(spark, sf001)).collect()
    assert_same_bag(got, expected)


def test_cleaning_runs_leave_each_other_alone(spark, odd, scratch):
    target = os.path.join(scratch, "clean-searches")
    first = cleaning.write_cleaned(spark, odd, "searches", target)
    second = cleaning.write_cleaned(spark, odd, "searches", target)
    assert first.count() == second.count() == cleaning.latest_clean(spark, target).count()
    assert cleaning.latest_clean(spark, target).inputFiles()[0] in second.inputFiles()
