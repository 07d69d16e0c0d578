"""CSV landing: strict extracts fail on a bad line, the review extract drops and counts it."""

import tempfile
from pathlib import Path

import pytest

from parcelmart.sources import landing
from parcelmart.sources.store import WarehouseStore


def _write(folder, name, text):
    path = Path(folder) / name
    path.mkdir(parents=True)
    (path / "part-0.csv").write_text(text, encoding="utf-8")
    return str(path)


@pytest.fixture()
def store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), register=False)


def test_strict_extract_lands_text_and_counts(spark, store):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up seller rows for the test.
    path = _write(folder, "sellers", 'seller_id,seller_zip_code_prefix,seller_city,seller_state\n'
                                     'a1,01001," sao paulo ",SP\nb2,,"city, ""quoted""",\n')
    result = landing.load_strict_table(store, path, "sellers")
    assert result.rows_loaded == 2
    rows = sorted(tuple(r) for r in store.read("raw", "sellers").collect())
    assert rows == [("a1", "01001", " sao paulo ", "SP"), ("b2", "", 'city, "quoted"', "")]
    again = landing.load_strict_table(store, path, "sellers")
    assert again.rows_loaded == 2 and store.read("raw", "sellers").count() == 2


def test_strict_extract_fails_on_wrong_field_count(spark, store):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
                                     "a1,01001,rio,RJ\nb2,01002,rio,RJ,extra\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST|fields"):
        landing.load_strict_table(store, path, "sellers")


def test_review_extract_keeps_multiline_text_and_drops_bad_record(spark, store):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
              "review_creation_date,review_answer_timestamp\n")
    # Made-up review text for the test, with an embedded CRLF, quotes, emoji and accents.
    good = 'r1,o1,5,,"linha um\r\nlinha “dois”, com ""aspas"" \U0001f600 ação",2018-01-01 00:00:00,2018-01-02 10:00:00\n'
    shifted = "r2,o2,texto,2018-01-01 00:00:00,2018-01-02 00:00:00,,\n"
    broken = "r3,o3,4,,too,many,fields,here\n"
    path = _write(folder, "order_reviews", header + good + shifted + broken)
    result = landing.load_reviews(store, path)
    assert (result.rows_loaded, result.rows_dropped) == (2, 1)
    rows = {r.review_id: r for r in store.read("raw", "order_reviews").collect()}
    assert rows["r1"].review_comment_message == 'linha um\r\nlinha “dois”, com "aspas" \U0001f600 ação'
    assert rows["r2"].review_score == "texto" and rows["r2"].review_answer_timestamp == ""
