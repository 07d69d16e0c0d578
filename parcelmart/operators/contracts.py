"""Table contracts Spark does not enforce: primary keys, NOT NULL and text limits.

Parquet tables accept neither a primary key nor a length-limited text type,
and a declared NOT NULL admits NULLs, so each rule is checked explicitly.
The report functions are lazy DataFrames; :func:`enforce` checks every rule
of a table in one job and raises before the table is published.

Key checks group by the key (one shuffle, with map-side partial counts),
and NULL and length counts ride along in the same aggregate, so the check
stays distributed however large the table is.  Only violations, capped to
a handful of examples, ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blind


class ContractViolation(ValueError):
    """Raised when a table breaks a declared key, NOT NULL or length rule."""


@dataclass(frozen=True)
class TableContract:
    """Rules of one staged table."""

    table: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    blind_key: bool = False  # compare the key ignoring case and accents


def key_violations(df: DataFrame, key: Sequence[str], table: str, blind_key: bool = False) -> DataFrame:
    """(table_name, key_value, occurrences) for NULL or repeated keys.

    ``key_value`` joins composite parts with '-', is NULL when any part is
    NULL (all NULL keys form one row), and for a case- and accent-blind key
    is the smallest spelling of the group.
    """
    parts = [F.col(c).cast("string") for c in key]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    grouped_on: Column = F.struct(*[(blind(p) if blind_key else p).alias(c) for c, p in zip(key, parts)])
    keyed = df.select(F.when(any_null, F.lit(None)).otherwise(grouped_on).alias("_k"),
                      F.when(any_null, F.lit(None).cast("string")).otherwise(text).alias("_text"))
    counted = keyed.groupBy("_k").agg(F.min("_text").alias("key_value"),
                                      F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "occurrences")


def null_counts(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """(table_name, column_name, null_count, passed) for required columns, in one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in columns])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.null_count",
                          (F.col("r.null_count") == 0).alias("passed"))


def length_report(df: DataFrame, limits: Mapping[str, int], table: str) -> DataFrame:
    """(table_name, column_name, max_length, longest, violations) in Unicode characters."""
    aggs = []
    for c, limit in limits.items():
        n = F.char_length(F.col(c))
        aggs += [F.max(n).alias(f"{c}__longest"), F.count_if(n > limit).alias(f"{c}__violations")]
    agg = df.agg(*aggs)
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(limit).cast("int").alias("max_length"),
                 F.col(f"{c}__longest").cast("int").alias("longest"),
                 F.col(f"{c}__violations").cast("long").alias("violations"))
        for c, limit in limits.items()])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.max_length",
                          "r.longest", "r.violations")


def contract_summary(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row of breach counts: bad keys, NULLs per required column, over-long values per column.

    Grouping by the key (partially aggregated map-side) carries the NULL and
    length counts along, and a second, tiny aggregate rolls the groups up, so
    all rules are checked in a single job.
    """
    parts = [F.col(c).cast("string") for c in contract.key]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    whole = F.struct(*[(blind(p) if contract.blind_key else p).alias(c) for c, p in zip(contract.key, parts)])
    key = F.when(any_null, F.lit(None)).otherwise(whole)
    measures = {f"null:{c}": F.col(c).isNull() for c in contract.not_null}
    measures.update({f"length>{n}:{c}": F.char_length(F.col(c)) > n for c, n in contract.max_length.items()})
    per_key = df.groupBy(key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(name) for name, cond in measures.items()])
    bad_key = F.col("_k").isNull() | (F.col("_rows") > 1)
    return per_key.agg(F.count_if(bad_key).alias("bad_keys"),
                       *[F.coalesce(F.sum(F.col(f"`{name}`")), F.lit(0)).alias(name) for name in measures])


def enforce(df: DataFrame, contract: TableContract, examples: int = 5) -> DataFrame:
    """Run the contract's checks (one job) and raise :class:`ContractViolation` on any breach.

    Returns ``df`` unchanged so the call can sit in a build chain.  Example
    offending keys are fetched only when the key rule is broken.
    """
    summary = contract_summary(df, contract).first().asDict()
    problems: list[str] = []
    if n_bad := summary.pop("bad_keys"):
        bad_keys = key_violations(df, contract.key, contract.table, contract.blind_key).take(examples)
        shown = ", ".join(f"{r.key_value!r} x{r.occurrences}" for r in bad_keys)
        problems.append(f"key ({', '.join(contract.key)}) is NULL or repeated for {n_bad} values, such as {shown}")
    problems += [f"{name} in {count} rows" for name, count in summary.items() if count]
    if problems:
        raise ContractViolation(f"{contract.table}: " + "; ".join(problems))
    return df
