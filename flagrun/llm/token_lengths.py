"""Exact histogram of document lengths in tokens, and what it tells of every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagrun.llm.encoding import encoder
from flagrun.llm.words import pieces
from flagrun.session import stage_table

#: Lengths summed together before the running totals; bounds each window's rows.
BLOCK = 4096


def document_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens`` of each document, its closing token included; null text counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in pieces(batches):
            sizes = [len(words.encode(t)) // 4 for t in batch.column("text").to_pylist()]
            # One row per length of the batch: Spark adds them up before shuffling.
            lengths, documents = np.unique(np.array(sizes, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)],
                                             ["n_tokens", "documents"])

    return docs.select("text").mapInArrow(count, "n_tokens long, documents long")


def context_limits(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document length that occurs, read as a context limit.

    documents: documents of exactly this length; longer: documents that the limit
    cuts; tokens_kept and tokens_cut: tokens within and beyond the limit over all
    documents; quantile: share of documents that fit.  An empty table gives no row.
    """
    sizes = (document_lengths(docs, tokenizer_file).groupBy("n_tokens")
             .agg(F.sum("documents").alias("documents"))
             .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    # Written once, since both sums below read it: texts are encoded a single time.
    sizes = stage_table(sizes, "token-lengths")
    above = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    tokens = F.col("n_tokens") * F.col("documents")
    within = sizes.select("*", F.sum("documents").over(above).alias("docs_up"),
                          F.sum(tokens).over(above).alias("tokens_up"))
    # The same sums over whole blocks: one row for each 4,096 lengths.
    blocks = sizes.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    later = Window.orderBy(F.desc("block"))
    blocks = blocks.select("block", (F.sum("d").over(later) - F.col("d")).alias("docs_above"),
                           (F.sum("t").over(later) - F.col("t")).alias("tokens_above"),
                           F.sum("d").over(Window.partitionBy(F.lit(0))).alias("all_docs"),
                           F.sum("t").over(Window.partitionBy(F.lit(0))).alias("all_tokens"))
    longer = F.col("docs_up") + F.col("docs_above") - F.col("documents")
    cut = (F.col("tokens_up") + F.col("tokens_above") - tokens) - longer * F.col("n_tokens")
    return within.join(blocks, "block").select(
        "n_tokens", "documents", longer.alias("longer"),
        (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
        (1 - longer / F.col("all_docs")).alias("quantile"))
