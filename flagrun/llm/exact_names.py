"""Exact duplicates by naming: equal texts get equal integers, different texts never do.

Texts are cut into blocks of one size.  Each distinct block gets an integer name,
then each distinct pair of adjacent names gets one, and so on until a document has
a single name.  Only distinct blocks are shuffled as text, so a text that fills a
third of the table crosses the network once per partition that holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import pieces
from flagrun.session import stage_table

BLOCK_BYTES = 4096


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each text with A-Z lower-cased; an empty or null text has one empty block."""
    for batch in pieces(batches):
        rows = []
        for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")),
                                strict=True):
            data = (text or "").encode().lower()
            whole = hashlib.sha256(data)
            count = max(1, -(-len(data) // BLOCK_BYTES))
            for i in range(count):
                block = data[i * BLOCK_BYTES:(i + 1) * BLOCK_BYTES]
                address = whole if count == 1 else hashlib.sha256(block)
                rows.append((doc_id, whole.hexdigest(), count, i, address.digest(), block))
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                      pa.binary(), pa.binary()), strict=True)],
            ["doc_id", "text_sha256", "pieces", "position", "address", "block"])


def _number(distinct: DataFrame, *order: str) -> DataFrame:
    """Give each row an integer name of its own, by sorting the rows of each partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def identities(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and (level, name), which two rows share exactly if their texts are equal."""
    blocks = docs.select("doc_id", "text").mapInArrow(
        _blocks, "doc_id long, text_sha256 string, pieces long, position long, "
                 "address binary, block binary")
    # The table of names is addressed by digest, so that texts need not travel to it again.
    names = stage_table(_number(blocks.select("block", "address").distinct(), "block")
                        .select("address", "name"), "block-names")
    level = 0
    named = stage_table(blocks.drop("block").join(names, "address").drop("address"), "named-0")
    done = named.where("pieces = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name")
    while not (open_rows := named.where("pieces > 1")).isEmpty():
        level += 1
        even = F.col("position") % 2 == 0
        pairs = open_rows.groupBy(
            "doc_id", "text_sha256", F.ceil(F.col("pieces") / 2).alias("pieces"),
            F.floor(F.col("position") / 2).alias("position")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = stage_table(pairs, f"pairs-{level}")
        names = stage_table(_number(pairs.select("left", "right").distinct(), "left", "right"),
                            f"pair-names-{level}")
        named = stage_table(pairs.join(names, ["left", "right"]).drop("left", "right"), f"named-{level}")
        done = done.unionByName(named.where("pieces = 1").select(
            "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
    return done


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document the one that stays of all with its text: the largest doc_id.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Rows that repeat with the same id and text count once.  Rows without an id stay
    only where no row of their group has one.
    """
    named = stage_table(identities(docs).distinct(), "identities")
    groups = stage_table(named.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
