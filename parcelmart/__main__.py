"""Run one job from the command line.

    python -m parcelmart <job> <raw_folder> [--output PATH] [--show N]

On a cluster, submit a driver script that calls ``parcelmart.__main__.main()``
with the package shipped in ``--py-files``; the job uses the session that
``spark-submit`` configures.

Without ``--output`` the first rows are printed; with it the result is
written as Parquet, replacing whatever was there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs


_NOT_JOBS = {"warehouse", "marts"}


def _job_names() -> list[str]:
    """Functions of ``jobs`` taking (spark, data_dir) and nothing else that lacks a default."""
    names = []
    for name, fn in vars(jobs).items():
        if not inspect.isfunction(fn) or fn.__module__ != jobs.__name__ or name.startswith("_") or name in _NOT_JOBS:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("raw_folder", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"parcelmart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
