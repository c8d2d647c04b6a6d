"""Token ids of documents as ORC files that trainers and Spark read in parallel.

Files follow each other in ascending doc_id order.  ORC stores the ids run-length
encoded in stripes, each of which a task can read alone.  Row indexes and Bloom
filters on doc_id let a reader skip the stripes without the documents it asks for.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagrun.llm.encoding import _byte_letters
from flagrun.llm.words import pieces

#: Closes every document.
END_ID = 0
#: Chunks kept per Python worker (about 200 bytes each) before the cache starts anew.
CACHE_CHUNKS = 1_000_000
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "compression": "zstd"}
FILE_COLUMNS = "doc_id long, part int, first long, n_tokens long, ids array<int>"

# Unicode white space, as the tokenizer's own pattern sees it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token spans two chunks: words with the space before them, or white space alone.
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ChunkEncoder(dict):
    """Maps a chunk of text to its ids as little-endian uint32 bytes, each encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_CHUNKS:
            self.clear()
        if chunk[-1] in ".," and chunk[-2:-1].isalpha():
            # A letter and the punctuation after it never share a token.
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif chunk.isascii() and chunk.removeprefix(" ").isalpha():
            # Letters only: one piece for the merges.
            ids = np.array([t.id for t in self.model.tokenize(chunk.translate(self.letters))], "<u4").tobytes()
        else:
            ids = self.whole(chunk)
        self[chunk] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and the closing id, as little-endian uint32 bytes."""
        # White space beside a special token is cut off before it is split.
        found = [self.whole(text)] if text and "<|" in text else map(self.__getitem__, _CHUNK.findall(text or ""))
        return b"".join([*found, END_BYTES])


END_BYTES = np.array([END_ID], "<u4").tobytes()
_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, loaded on first use."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, done = encoder(path).encode, 0
        for batch in pieces(batches):
            found = [encode(text.as_py()) for text in batch.column("text")]
            counts = np.array([len(ids) // 4 for ids in found], np.int64)
            ends = np.cumsum(counts)
            ids = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                           pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(done + ends - counts), pa.array(counts), ids],
                ["doc_id", "part", "first", "n_tokens", "ids"])
            done += int(ends[-1]) if len(ends) else 0
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all texts (``doc_id``, ``text``), in ascending doc_id order.

    A null text counts as empty: its only id is the closing one.  Rows without an id
    come first, and rows that share one follow each other.  Further columns are left
    out.  ``first`` counts the ids before a document in its file, numbered ``part``.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (rows.withColumn("part", F.spark_partition_id()).mapInArrow(_encode(tokenizer), FILE_COLUMNS)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of written files."""
    files = spark.read.schema(FILE_COLUMNS).orc(path)
    # One row per file; the ids themselves are not read for it.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # A short row per file is far less than the file list that every scan plans with.
    return files.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"),
                                             "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids = np.asarray(lists.flatten()).astype("<u4", copy=False)
        ends = np.cumsum(np.asarray(lists.value_lengths(), np.int64))
        counts = np.diff(ends, prepend=0)
        sums = [zlib.crc32(ids[end - count:end]) for end, count in zip(ends, counts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(counts),
                                          pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian uint32."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
