"""JSON files that each hold one large object keyed by id or name, read by many tasks.

Such a file can't be cut at line ends: it may be a single line, and its text may hold any
bracket or comma.  It is cut into chunks at commas of any kind first.  A chunk notes how
its quotes and brackets add up, both for a start outside and inside a string; running sums
over these short notes then tell how each chunk really starts, and so which commas part
the object's own entries.  Entries that run over several chunks are joined again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrun.session import stage_table
from flagrun.sources.files import path_exists

#: Characters of a chunk; a single value without a comma can be longer.
CHUNK = 1 << 20
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_NOTE = "struct<depth:int,commas:map<int,long>>"
_CHUNKS = f"file string, start long, seq long, text string, quotes int, outside {_NOTE}, inside {_NOTE}"
_STEP = np.zeros(256, np.int8)
_STEP[list(b"{[")], _STEP[list(b"}]")] = 1, -1


def _scan(text: str, quoted: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """UTF-8 bytes, the depth of brackets after each, and the commas outside strings."""
    data = text.encode()
    # Escaped characters, quotes among them, count as plain ones.
    plain = np.frombuffer(_ESCAPE.sub(b"__", data), np.uint8)
    outside = (np.cumsum(plain == ord('"')) + quoted) % 2 == 0
    return data, np.cumsum(_STEP[plain] * outside), np.flatnonzero((plain == ord(",")) & outside)


def _chunk(key: tuple, seq: int, fragments: list[str]) -> dict:
    text = ",".join([*fragments, ""])
    notes = []
    for quoted in (0, 1):
        _, depth, commas = _scan(text, quoted)
        levels, counts = np.unique(depth[commas], return_counts=True)
        notes.append({"depth": int(depth[-1]), "commas": list(zip(levels.tolist(), counts.tolist()))})
    quotes = _ESCAPE.sub(b"", text.encode()).count(b'"') % 2
    return {"file": key[0], "start": key[1], "seq": seq, "text": text, "quotes": quotes,
            "outside": notes[0], "inside": notes[1]}


_NOTE_TYPE = pa.struct([("depth", pa.int32()), ("commas", pa.map_(pa.int32(), pa.int64()))])
_CHUNK_TYPE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("seq", pa.int64()), ("text", pa.string()),
                         ("quotes", pa.int32()), ("outside", _NOTE_TYPE), ("inside", _NOTE_TYPE)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a split's fragments, which come in the file's order, to chunks."""
    key, seq, size, fragments = None, 0, 0, []

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([_chunk(key, seq, fragments)] if fragments else [], _CHUNK_TYPE)

    for batch in batches:
        for value, *at in zip(*(c.to_pylist() for c in batch.columns)):
            if at != key or size > CHUNK:
                yield done()
                seq, size, fragments = seq + 1 if at == key else 0, 0, []
                key = at
            fragments.append(value)
            size += len(value) + 1
    yield done()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut chunks at the commas between the object's own entries, and number these in their file."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data, depth, commas = _scan(row["text"], row["quoted"])
            cuts = [0, *(commas[depth[commas] + row["depth"] == 1] + 1).tolist(), len(data)]
            for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
                rows.append({"file": row["file"], "entry": row["before"] + i, "start": row["start"], "seq": row["seq"],
                             "piece": data[low:high].decode(), "edge": i in (0, len(cuts) - 2)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("file", pa.string()), ("entry", pa.int64()), ("start", pa.int64()), ("seq", pa.int64()),
            ("piece", pa.string()), ("edge", pa.bool_())]))


def _parse(piece: str, first: bool, last: bool) -> tuple[str | None, str | None, bool]:
    """Key, value and whether the entry is sound.  Every piece ends with one comma."""
    text = piece[:-1].strip()
    if first:
        text = text.removeprefix("\ufeff").lstrip()
        if text[:1] != "{":
            return None, None, False
        text = text[1:].strip()
    if last:
        if text[-1:] != "}":
            return None, None, False
        text = text[:-1].strip()
        if first and not text:
            return None, None, True
    try:
        (key, value), = json.loads(f"{{{text}}}").items()
        return key, text[json.JSONDecoder().raw_decode(text)[1]:].lstrip()[1:].strip(), True
    except ValueError:
        return None, None, False


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_parse(r["piece"], r["entry"] == 0, r["last"]) for r in batch.to_pylist()]
        keys, values, sound = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(keys, pa.string()),
                                          pa.array(values, pa.string()), pa.array(sound, pa.bool_())],
                                         ["file", "key", "value", "sound"])


def read_keyed_json(spark: SparkSession, path: str, broken_as_empty: bool = False) -> DataFrame:
    """key and value (JSON text) of every entry of the objects in the files at ``path``.

    A key that comes twice gives two rows.  A file that isn't one whole JSON object fails
    the job, or counts as empty; so does a missing path.
    """
    if broken_as_empty and not path_exists(spark, path):
        return spark.createDataFrame([], "key string, value string")
    fragments = spark.read.option("lineSep", ",").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    chunks = stage_table(fragments.mapInArrow(_chunks, _CHUNKS), "json-chunks")

    # One short row per chunk.  Its quotes tell whether the next one starts in a string, ...
    earlier = Window.partitionBy("file").orderBy("start", "seq").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    notes = chunks.select("file", "start", "seq", "quotes", "outside", "inside").withColumn("quoted", total("quotes") % 2)
    # ... which tells the depth it starts at, and this the entries that end in it.
    notes = notes.withColumn("note", F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside")))
    notes = notes.withColumn("depth", total("note.depth"))
    ended = F.coalesce(F.try_element_at("note.commas", (1 - F.col("depth")).cast("int")), F.lit(0))
    notes = notes.withColumn("ended", ended).withColumn("before", total("ended"))
    notes = stage_table(notes.select("file", "start", "seq", "quoted", "depth", "before", "ended"), "json-notes")

    pieces = chunks.select("file", "start", "seq", "text").join(
        notes.drop("ended"), ["file", "start", "seq"]).mapInArrow(
        _pieces, "file string, entry long, start long, seq long, piece string, edge boolean")
    parts = F.sort_array(F.collect_list(F.struct("start", "seq", "piece")))
    joined = pieces.where("edge").groupBy("file", "entry").agg(
        F.array_join(F.transform(parts, lambda p: p["piece"]), "").alias("piece"))
    ends = notes.groupBy("file").agg(F.sum("ended").alias("final"))
    # The last comma of a file was added with its last chunk and ends no entry.
    whole = (pieces.where("not edge").select("file", "entry", "piece").unionByName(joined)
             .join(ends, "file").select("file", "entry", "piece", (F.col("entry") == F.col("final")).alias("last")))
    entries = whole.mapInArrow(_entries, "file string, key string, value string, sound boolean")
    if broken_as_empty:
        entries = stage_table(entries, "json-entries")
        entries = entries.join(entries.where("not sound").select("file").distinct(), "file", "left_anti")
    else:
        error = F.raise_error(F.concat(F.lit("not one whole JSON object: "), F.col("file")))
        entries = entries.withColumn("key", F.when(F.col("sound"), F.col("key")).otherwise(error.cast("string")))
    return entries.where("key is not null").select("key", "value")


def _object(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One object per task, an entry a line."""
    lead = "{"
    for batch in batches:
        lines = []
        for key, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
            lines.append(f"{lead}{json.dumps(key, ensure_ascii=False)}: {value}")
            lead = ","
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["{}" if lead == "{" else "}"])], ["value"])


def write_keyed_json(entries: DataFrame, path: str) -> None:
    """Write rows of key and value (JSON text) as JSON objects, one a file."""
    entries.select("key", "value").mapInArrow(_object, "value string").write.text(path)
