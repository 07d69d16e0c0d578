import os
import tempfile

import pytest

import duckdb

from parcelmart.plans.warehouse import MART_MODELS, STAGING_MODELS, Warehouse
from parcelmart.session import local_session
from parcelmart.sources.raw import RAW_COLUMNS, RawTables, raw_schema

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return local_session("*", 8, app="parcelmart-tests", scratch=scratch)


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def make_raw(spark, **tables):
    """RawTables from small row lists; tables not given are empty."""
    frames = {}
    for name in RAW_COLUMNS:
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, raw_schema(name))
    return RawTables(spark, frames)


def duck_tables(spark, folder):
    """A DuckDB connection with the raw tables and the models built from them, under their own names."""
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    models, target = Warehouse.from_parquet(spark, folder, "2020-01-01 00:00:00"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STAGING_MODELS + MART_MODELS:
        models.model(name).write.parquet(f"{target}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}/{name}/*.parquet')")
    return con
