"""The corpus pipeline on the small tables and on those with odd rows."""

from collections import Counter

import pytest

import corpus_pipeline
from parcelmart.llm import decontamination, simhash
from parcelmart.llm.storage import read_table, stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_only_given_documents(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "place"]
    assert 0 < final.count() and final.select(*docs.columns).distinct().exceptAll(docs.distinct()).count() == 0


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {"": read_table(spark, folder, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        docs[name] = stored(stage(spark, list(docs.values())[-1], folder))
    given, good, single, clean, mixed, placed = docs.values()
    ids = {name: Counter(r.doc_id for r in rows.select("doc_id").collect()) for name, rows in docs.items()}
    labels = read_table(spark, folder, "labels").where("quality = 0 or toxic = 1")
    bad = labels.count()
    assert good.join(labels, "doc_id").count() < 0.1 * bad < good.count()
    groups = simhash.near_duplicate_groups(single)
    assert groups.select("component").distinct().count() == single.count() < good.count()
    benchmark = read_table(spark, folder, "benchmark")
    assert decontamination.benchmark_hits(clean, benchmark).isEmpty() and not decontamination.benchmark_hits(single, benchmark).isEmpty()
    assert set(ids["source_mix"]) <= set(ids["benchmark_leaks"]) and max(ids["source_mix"].values()) > 1
    assert ids["shards"] == ids["source_mix"] and placed.where("place.shard is null").isEmpty()


def test_a_pipeline_stage_takes_an_empty_table(spark, data_dir):
    none = read_table(spark, f"{data_dir}/sf0.001", "documents").where("false")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, f"{data_dir}/sf0.001").count() == 0


def test_the_near_duplicate_stage_broadcasts_no_places(spark, monkeypatch, tmp_path):
    # Documents made up for the test, stored because Spark estimates sizes from files.
    spark.range(200).selectExpr("id as doc_id", "concat('text number ', id, ' of these') as text").write.parquet(f"{tmp_path}/documents")
    plans, components = [], simhash.connected_components

    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(simhash, "connected_components", seen)
    assert corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/documents"), "").count() > 0
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
