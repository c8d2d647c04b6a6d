"""Rows that share an id or have none go through every stage as documents of their own."""

import pytest

import corpus_pipeline as pipeline

ITEM = " ".join(f"q{i}" for i in range(40))
BASE = " ".join(f"w{i}" for i in range(100))
# Invented texts: some repeat with their id, some have no id.
ROWS = [(1, BASE), (1, BASE), (1, "other words"), (None, f"{BASE} more"), (None, f"before {ITEM}"), (None, "no id"),
        (2, "two"), (None, "no id"), (3, f"{ITEM} after it")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def texts(docs):
    return sorted(r.text for r in docs.collect())


def test_keys_are_unique_and_keep_ids(spark, folder):
    rows = pipeline.keyed(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    keys = [r[pipeline.ROW] for r in rows]
    assert len(set(keys)) == len(rows) == len(ROWS) and None not in keys and {1, 2, 3} <= set(keys)
    assert all(r.doc_id == r[pipeline.ROW] for r in rows if r[pipeline.ROW] <= 3)


def test_each_stage_decides_by_row(spark, folder):
    docs, every = spark.read.parquet(f"{folder}/documents.parquet"), sorted(text for _, text in ROWS)
    assert texts(pipeline.keep_quality(spark, docs, folder)) == every
    assert texts(pipeline.drop_copies(spark, docs, folder)) == sorted(set(every))
    assert texts(pipeline.drop_leaks(spark, docs, folder)) == [t for t in every if ITEM not in t]
    near = texts(pipeline.drop_near_copies(spark, docs, folder))
    assert sum(BASE in t for t in near) == 1 and {"other words", "two", "no id"} <= set(near)


def test_rejected_rows_leave_alone(spark, folder, monkeypatch):
    """A row without an id can be rejected, and one that shares an id leaves without the other."""
    monkeypatch.setattr(pipeline.resampling, "resample", lambda docs, labels: docs.selectExpr(
        "doc_id", "text not in ('no id', 'other words') as kept"))
    left = texts(pipeline.keep_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    assert left == sorted(text for _, text in ROWS if text not in ("no id", "other words"))
