"""Each job with an independent DuckDB statement is compared with it on sf0.01
and on the small table set with nulls, repeats and repeated keys."""

import os

import pandas as pd
import pytest
from compare import duck, mismatches

from chronofeat.plans import duckdb_sql, jobs

NAMES = sorted(duckdb_sql.ORACLES)


@pytest.fixture(scope="module")
def dirs(data_root):
    return {"sf0.01": os.path.join(data_root, "sf0.01"), "odd": os.path.join(data_root, "odd")}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, dirs, which, name):
    d = dirs[which]
    got = getattr(jobs, name)(spark, d).toPandas()
    want = duck(d).execute(duckdb_sql.ORACLES[name]).df()
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c])]
    assert mismatches(got, want, floats) == []
