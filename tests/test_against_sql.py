"""Each job against the same result stated in DuckDB SQL, over the sf0.01 tables and over the
small tables with nulls, repeated rows and repeated keys."""

import datetime as dt

import pandas as pd
import pytest

from perilscope import jobs
from perilscope.duckdb_sql import QUERIES
from tests.compare import assert_same_rows, duckdb_frame


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, sf001, name):
    actual = spark_frame(getattr(jobs, name)(spark, sf001))
    expected = duckdb_frame(sf001, QUERIES[name])
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, columns=list(actual.columns))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    actual = spark_frame(getattr(jobs, name)(spark, odd))
    expected = duckdb_frame(odd, QUERIES[name])
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, columns=list(actual.columns))
