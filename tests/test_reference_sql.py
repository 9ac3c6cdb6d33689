"""Every job that has reference SQL beside its code returns the same rows as
that SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest
from conftest import data_dir
from oracle import PLANS, assert_same_bag, duck_rows, reference_sql

import marquee.plans

JOB_SQL = sorted(p.stem for p in PLANS.glob("*.sql") if p.stem != "cleaned_tables")


def job(name: str):
    for info in pkgutil.iter_modules(marquee.plans.__path__):
        module = importlib.import_module(f"marquee.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("drop", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql(spark, name, drop):
    folder = data_dir(drop)
    got = job(name)(spark, folder).collect()
    expected = duck_rows(folder, reference_sql(name))
    assert_same_bag(got, expected)
