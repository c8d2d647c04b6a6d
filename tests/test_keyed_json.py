"""Large JSON objects are read the same wherever their files are cut."""

import json

import pytest

from flagrun.session import scratch_path
from flagrun.sources import keyed_json
from flagrun.sources.bulk import read_player_cache
from flagrun.sources.keyed_json import read_keyed_json, write_keyed_json

# Made-up entries with everything that could mislead a cut: brackets, commas, quotes and escapes in text.
ENTRIES = {str(i): {"name": text, "deep": {"x": [i, [i, {"y": text}]], "1": {"}": None}}, "n": i}
           for i, text in enumerate(['},"5":{', "a,b", '\\', '\\"', '"', "{[", "]}", "", "ß σ 😀", " \n\t,", ",,,"] * 40)}
ENTRIES |= {'od"d,key': [], "": {}, "plain": 5, "text": 'a "b", {c', "none": None, " sp ace ": {"a": 1}, "long": "x, " * 3000}


def store(spark, text):
    path = scratch_path(spark, "json").removeprefix("file:") + ".json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def entries(df):
    return sorted((r.key, json.dumps(json.loads(r.value))) for r in df.collect())


@pytest.mark.parametrize("indent", [None, 4])
@pytest.mark.parametrize("split,chunk", [("128m", 1 << 20), ("900b", 64)])
def test_every_entry_is_read_once(spark, monkeypatch, indent, split, chunk):
    monkeypatch.setattr(keyed_json, "CHUNK", chunk)
    path = store(spark, json.dumps(ENTRIES, indent=indent, ensure_ascii=indent is None))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        if split == "900b":
            assert spark.read.option("lineSep", ",").text(path).rdd.getNumPartitions() > 20
        assert entries(read_keyed_json(spark, path)) == sorted((k, json.dumps(v)) for k, v in ENTRIES.items())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_written_objects_are_json_and_read_back(spark):
    rows = [(k, json.dumps(v)) for k, v in ENTRIES.items()] + [("plain", "6")]
    path = scratch_path(spark, "objects")
    write_keyed_json(spark.createDataFrame(rows, "key string, value string").repartition(3), path)
    parts = spark.read.text(path, wholetext=True).collect()
    assert len(parts) == 3 and {k: v for p in parts for k, v in json.loads(p.value).items()}.keys() == ENTRIES.keys()
    assert entries(read_keyed_json(spark, path)) == sorted((k, json.dumps(json.loads(v))) for k, v in rows)


@pytest.mark.parametrize("text", ["", "{", "[1, 2]", '{"a": {"url": "u"}', '{"a": {"url": "u"}} x', '{"a": {}, }', "{,}",
                                  '{"a": {}, "b": {"url": tru}}', '{"a": {}},{"b": {}}', '{"a": "b}', "null", '{"a"}'])
def test_broken_caches_count_as_empty(spark, text):
    path = store(spark, text)
    assert read_player_cache(spark, path, ["url"]).count() == 0
    if text:
        with pytest.raises(Exception, match="not one whole JSON object"):
            read_keyed_json(spark, path).collect()


def test_empty_and_missing_caches(spark):
    assert read_player_cache(spark, store(spark, " {\n} "), ["url"]).count() == 0
    assert read_player_cache(spark, scratch_path(spark, "missing"), ["url"]).count() == 0
