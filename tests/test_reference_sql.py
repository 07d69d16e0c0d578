"""Every report with a reference statement equals its DuckDB result on the shared tables."""

import decimal

import pytest

from parcelmart import jobs
from parcelmart.plans.reference_sql import available, reference_sql
from tests.conftest import duck_tables


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def duck(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck_tables(spark, folder)


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, duck, name):
    folder, con = duck
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    rel = con.execute(reference_sql(name))
    expected = rel.fetchall()
    assert df.columns == [d[0] for d in rel.description]
    assert _rows(got) == _rows(expected)
