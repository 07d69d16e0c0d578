"""Merges and table replacement over made-up rows: keys stay unique, and a stopped write changes nothing."""

import pytest
from pyspark.sql import functions as F

from parcelmart.plans.merge import PartitionedTable, staged_orders_table, upsert
from parcelmart.sources.raw import raw_schema
from parcelmart.sources.versions import VersionedTable
from parcelmart.streaming import orders as streams


def _table(spark, folder):
    return PartitionedTable(spark, str(folder), "month", lambda df: F.substring(df["day"], 1, 7))


def _days(spark, *rows):
    return spark.createDataFrame(rows, "id string, day string")


def test_a_row_that_changes_partition_is_stored_once(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.merge(_days(spark, ("a", "2018-01-31"), ("b", "2018-01-05"), ("c", "2018-03-01"), ("d", None)), "id")
    untouched = table.folders()["2018-03"]
    moved = _days(spark, ("a", "2018-02-01"), ("d", "2018-02-02"))
    for _ in range(2):
        rows = table.merge(moved, "id").collect()
        assert sorted(map(tuple, rows)) == [("a", "2018-02-01"), ("b", "2018-01-05"), ("c", "2018-03-01"), ("d", "2018-02-02")]
    assert table.folders()["2018-03"] == untouched


def test_repeated_incoming_keys_and_empty_tables(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert table.merge(_days(spark), "id").count() == 0
    assert table.merge(_days(spark, ("a", "2018-01-02"), ("a", "2018-01-02"), ("a", "2018-01-01")), "id").collect() == [
        ("a", "2018-01-02")]


def test_a_merge_stopped_before_its_switch_changes_nothing(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    table.merge(_days(spark, ("a", "2018-01-31"), ("b", "2018-01-05")), "id")
    change = _days(spark, ("a", "2018-02-01"))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_switch", stop)
        table.merge(change, "id")
    assert sorted(r.day for r in table.read().collect()) == ["2018-01-05", "2018-01-31"]
    assert sorted(r.day for r in table.merge(change, "id").collect()) == ["2018-01-05", "2018-02-01"]


def test_an_unfinished_version_file_never_hides_the_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    upsert(table, _days(spark, ("a", "1"), ("b", "1")), "id")
    # What a writer leaves that stops while it drafts the next version.
    (tmp_path / "_versions" / "draft-0").write_text("{")
    (tmp_path / "data-0").mkdir()
    again = VersionedTable(spark, str(tmp_path))
    assert sorted(map(tuple, upsert(again, _days(spark, ("a", "2")), "id").collect())) == [("a", "2"), ("b", "1")]


def test_a_failed_check_keeps_the_old_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(3))

    def reject(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="5"):
        table.commit(spark.range(5), reject)
    assert table.read().count() == 3


def test_the_last_row_of_an_order_in_a_batch_counts(spark, tmp_path):
    # Made-up order: approved, then shipped, then with a purchase time corrected into the next month.
    times = [("approved", "2018-01-31 23:00:00"), ("shipped", "2018-01-31 23:00:00"), ("canceled", "2018-02-01 01:00:00")]
    rows = [("o1", "c1", status, bought, "", "", "", "2018-03-01 00:00:00") for status, bought in times]
    source, target = str(tmp_path / "source"), staged_orders_table(spark, str(tmp_path / "orders"))
    for wave in (rows[:2][::-1] + rows[:2], rows[1:]):
        spark.createDataFrame(wave, raw_schema("order_headers")).coalesce(1).write.mode("append").parquet(source)
        streams.orders_upsert_stream(spark, source, target, str(tmp_path / "progress")).awaitTermination()
        assert [r.order_status for r in target.read().collect()] == [wave[-1][2]]
