"""The command-line entry point runs a job and writes its result."""

import tempfile

from parcelmart import jobs
from parcelmart.__main__ import _job_names, main


def test_cli_lists_jobs_and_writes_a_result(spark, data_dir):
    names = _job_names()
    assert {"seller_lead_time_vs_market", "validate_warehouse", "profile_raw_layer"} <= set(names)
    assert "warehouse" not in names
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/busiest"
    main(["busiest_purchase_days", f"{data_dir}/sf0.001", "--output", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in jobs.busiest_purchase_days(spark, f"{data_dir}/sf0.001").collect())
    assert written == expected
