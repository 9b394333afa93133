"""Every job with a DuckDB statement returns the same rows as that statement (sf0.01)."""

from __future__ import annotations

import pytest

from airshed import jobs
from airshed.jobs_sql import DUCKDB_STATEMENTS
from oracle import compare, duck

# Jobs that need a writable feature table are checked against their statements elsewhere.
STORE_JOBS = {"daily_feature_update", "feature_catchup"}
NAMES = sorted(n for n in DUCKDB_STATEMENTS if n not in STORE_JOBS)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert compare(df, con, DUCKDB_STATEMENTS[name]) is None


def test_store_jobs_match_sql(spark, sf001, con, tmp_path):
    from airshed.sources.feature_store import FeatureStore
    from airshed.sources.tables import Catalog

    for name in sorted(STORE_JOBS):
        path = str(tmp_path / name)
        FeatureStore(spark, path).import_stored(Catalog(spark, sf001).daily_features())
        df = getattr(jobs, name)(spark, sf001, path)
        assert compare(df, con, DUCKDB_STATEMENTS[name]) is None, name
