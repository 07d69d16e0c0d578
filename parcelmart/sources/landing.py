"""Land CSV extracts as all-text raw tables.

Two loaders mirror the two kinds of extract:

* strict extracts (one record per line) are read by position into a fixed
  all-string schema and a line with the wrong number of fields fails the
  load;
* the review extract has quoted messages that span lines, so it is read
  multi-line and a malformed record is dropped and counted instead.

The CSV convention is comma separation, double-quote quoting with doubled
inner quotes, one header row, and NULL written as an empty field.  Empty
fields land as ``''``.  Every column is written to the raw table before
anything is counted: with column pruning, Spark's CSV reader would not see
the surplus fields of a bad line.  Row counts are observed during the write,
so each extract is parsed once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .raw import RAW_COLUMNS, REVIEW_TABLE, STRICT_TABLES, raw_schema
from .store import WarehouseStore

_CORRUPT = "_malformed_record"
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_loaded: int
    rows_dropped: int = 0


def _reader(spark: SparkSession, schema: T.StructType, **options):
    reader = (spark.read.schema(schema)
              .option("header", "true").option("sep", ",")
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def _as_landed(df: DataFrame, table: str) -> DataFrame:
    # Empty fields land as '' rather than NULL.
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS[table]])


def read_strict_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A strict extract as an all-string DataFrame; a bad line raises on evaluation."""
    df = _reader(spark, raw_schema(table), mode="FAILFAST", multiLine="false").csv(path)
    return _as_landed(df, table)


def load_strict_table(store: WarehouseStore, path: str, table: str) -> LoadResult:
    """Land one strict extract into ``raw.<table>``, replacing an earlier load."""
    obs = Observation(f"land_{table}")
    df = read_strict_csv(store.spark, path, table).observe(obs, F.count(F.lit(1)).alias("rows"))
    store.write(df, "raw", table)
    result = LoadResult(table, int(obs.get["rows"]))
    log.info("landed %s: %d rows", table, result.rows_loaded)
    return result


def load_raw_tables(spark: SparkSession, extract_dir: str, store: WarehouseStore,
                    tables=STRICT_TABLES) -> DataFrame:
    """Create the layers, land each strict extract ``{extract_dir}/{table}``, and report counts."""
    store.create_layers()
    results = [load_strict_table(store, f"{extract_dir.rstrip('/')}/{t}", t) for t in tables]
    return spark.createDataFrame([(r.table_name, r.rows_loaded) for r in results],
                                 "table_name string, rows_loaded bigint")


def read_multiline_csv(spark: SparkSession, path: str, table: str = REVIEW_TABLE) -> DataFrame:
    """A multi-line extract with a flag column marking malformed records."""
    schema = raw_schema(table).add(T.StructField(_CORRUPT, T.StringType(), True))
    df = _reader(spark, schema, mode="PERMISSIVE", multiLine="true",
                 columnNameOfCorruptRecord=_CORRUPT).csv(path)
    return df


def load_reviews(store: WarehouseStore, path: str, table: str = REVIEW_TABLE) -> LoadResult:
    """Land the review extract, dropping and counting malformed records.

    Text is kept byte for byte: line breaks, spaces, case, emoji and accents.
    """
    obs = Observation(f"land_{table}")
    parsed = read_multiline_csv(store.spark, path, table)
    bad = F.col(_CORRUPT).isNotNull()
    observed = parsed.observe(obs, F.count_if(~bad).alias("kept"), F.count_if(bad).alias("dropped"))
    store.write(_as_landed(observed.where(~bad), table), "raw", table)
    result = LoadResult(table, int(obs.get["kept"]), int(obs.get["dropped"]))
    if result.rows_dropped:
        log.warning("landed %s: %d records, dropped %d malformed", table, result.rows_loaded, result.rows_dropped)
    else:
        log.info("landed %s: %d records, none malformed", table, result.rows_loaded)
    return result


def land_all(spark: SparkSession, extract_dir: str, store: WarehouseStore) -> list[LoadResult]:
    """Land the eight strict extracts and the review extract found under ``extract_dir``."""
    store.create_layers()
    base = extract_dir.rstrip("/")
    results = [load_strict_table(store, f"{base}/{t}", t) for t in STRICT_TABLES]
    results.append(load_reviews(store, f"{base}/{REVIEW_TABLE}"))
    return results
