"""Every job that has reference SQL returns the same rows as DuckDB does."""

import importlib
import os

import duckdb
import pytest

from courtline.plans import reference_sql
from tests.compare import assert_same

MODULES = ["courtline.plans.games_jobs", "courtline.plans.crawl_jobs", "courtline.plans.box_score_jobs", "courtline.plans.model_jobs"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.jobs())
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    con = duckdb.connect()
    for t in ("team_games", "page_store", "fetch_attempts"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected = con.sql(reference_sql.statement(name)).fetchall()
    df = job(name)(spark, data_dir)
    assert_same([tuple(r) for r in df.collect()], expected)
