"""Plan shape: jobs stay in the JVM and scans read only the columns they need."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import marquee.plans

BATCH_MODULES = ["catalog", "cleaning", "deployment", "matching", "people", "profiles", "sales", "sketches"]
WRITING = {
    "load_users", "load_tickets", "load_credits", "load_searches", "load_movies", "merge_credit_shards",
    "clean_all_tables", "quarantine_bad_movies", "export_catalog_csv", "deploy_layout", "deploy_site",
    "actor_costar_components",
}


def jobs():
    for info in pkgutil.iter_modules(marquee.plans.__path__):
        if info.name not in BATCH_MODULES:
            continue
        module = importlib.import_module(f"marquee.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters.values()
            required = [p.name for p in sig if p.default is inspect.Parameter.empty]
            own = fn.__module__ == module.__name__ and not name.startswith("_")
            if own and required == ["spark", "root"] and name not in WRITING:
                yield name, fn


@pytest.mark.parametrize("name,fn", list(jobs()))
def test_no_python_evaluation(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    from marquee.plans import profiles

    plan = profiles.earliest_search_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    searches_scan = [line for line in plan.split("\n") if "searches.parquet" in line]
    assert searches_scan
    for line in searches_scan:
        assert "from_realese_date" in line and "actors" not in line


def test_catalog_filter_reaches_scan(spark, sf001):
    from pyspark.sql import functions as F

    from marquee.sources.catalog import CinemaData

    df = CinemaData(spark, sf001).tickets().where(F.col("city") == "Sea Gate")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Sea Gate)]" in plan
