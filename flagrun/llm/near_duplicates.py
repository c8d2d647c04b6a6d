"""Exact Jaccard join of documents on word shingles, as groups of linked documents.

A shingle order makes its smallest shingles pivots, and each document falls into
the region of the pivot it holds.  Combining a few orders gives small regions, and
many such divisions laid over each other replicate documents near a border: two at
similarity 0.8 share no region with a chance below one in a billion.  A region is
then joined around one of its documents after another.  Distances to the last one
bound all others by the triangle inequality, and so does the number of shingles that a
document shares with any other; most pairs are never compared, and documents that are
already linked are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import Words, mix, pieces, read_words, signed, span_hashes
from flagrun.operators.components import components
from flagrun.session import stage_table

SHINGLE = 5
#: Two documents link at this many per cent of their union.
PERCENT = 80
#: Orders combined in one division, and divisions: (1 - 0.8**4)**40 is 7e-10.
ORDERS, DIVISIONS = 4, 40
_FACTORS = mix(np.arange(1, ORDERS * DIVISIONS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_WEIGHTS = mix(np.arange(1001, 1001 + ORDERS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; shorter texts are one shingle."""
    at, hashes = words.windows(SHINGLE)
    bounds = np.searchsorted(at, words.first)
    counts = words.counts()
    whole = span_hashes(words.hashes, words.first[:-1], words.first[1:])
    for i, count in enumerate(counts):
        if count >= SHINGLE:
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
        else:
            yield whole[i:i + 1] if count else whole[:0]


def regions(shingles: np.ndarray) -> np.ndarray:
    """The region that holds a document in each division."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(smallest, (values[i:i + 4096, None] * _FACTORS).min(axis=0), out=smallest)
    keys = smallest.reshape(DIVISIONS, ORDERS).astype(np.uint64) * _WEIGHTS
    return mix(keys.sum(axis=1, dtype=np.uint64) + np.arange(DIVISIONS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(read_words(batch.column("text"), fold=True)))
        sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
        found = [regions(s) if len(s) else s for s in sets]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), signed(sums[:, 0].copy()),
             signed(sums[:, 1].copy()), pa.ListArray.from_arrays(pa.array(offsets), signed(np.concatenate(found)))],
            ["doc_id", "n_shingles", "set_a", "set_b", "regions"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(read_words(batch.column("text"), fold=True)))
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), signed(np.concatenate(sets)))],
            ["unit", "shingles"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Shared shingles and Jaccard distance of each pair (unit, pivot), and whether the two link."""
    both = (pairs.join(sets, "unit")
            .join(sets.select(F.col("unit").alias("pivot"), F.col("shingles").alias("others")), "pivot"))
    common = F.size(F.array_intersect("shingles", "others"))
    sized = both.select("unit", "pivot", common.alias("common"),
                        (F.size("shingles") + F.size("others") - common).alias("union"))
    return sized.select("unit", "pivot", F.col("common").alias("shared"),
                        (1 - F.col("common") / F.col("union")).alias("distance"),
                        (100 * F.col("common") >= PERCENT * F.col("union")).alias("linked"))


def _shared_sizes(sets: DataFrame) -> DataFrame:
    """(unit, common): how many of a unit's shingles any other unit has too."""
    owners = sets.select("unit", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("units"), F.min("unit").alias("unit"))
    own = owners.where("units = 1").groupBy("unit").agg(F.count(F.lit(1)).alias("own"))
    return sets.select("unit", F.size("shingles").alias("n")).join(own, "unit", "left").select(
        "unit", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))


def _join_regions(members: DataFrame, sets: DataFrame) -> DataFrame | None:
    """(node, component) for all linked members (region, unit, n_shingles, common); None without links.

    Every step compares a region's members with some of them, its pivots, which then
    leave: one at first, the one that shares most of its shingles with others, then eight,
    and 64 times as many in each later step.  Left out are members of the pivot's own group,
    those too small or large for it, those that share too few shingles with anyone, and those
    whose distances to the first pivot are too far apart.  After the first step, regions with
    the same pivot become one.
    """
    reach = 1 - PERCENT / 100 + 1e-9
    members = members.select("*", F.col("unit").alias("component"))
    links = groups = None
    pivots_at_once = 1
    while True:
        first_step = pivots_at_once == 1
        own_part = 1 - F.col("common") / F.col("n_shingles")
        known = [c for c in members.columns if c != "region"]
        pivots = stage_table(members.groupBy(
            "region", F.pmod(F.xxhash64("unit"), F.lit(pivots_at_once)).alias("turn")).agg(
            F.min(F.struct(own_part.alias("own"), *known)).alias("p"),
            F.min("component").alias("low"), F.max("component").alias("high")), "pivots")
        # Regions whose members are all in one group are done.
        unsettled = stage_table(pivots.groupBy("region").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                                .where("low < high").select("region"), "unsettled")
        if unsettled.isEmpty():
            return groups
        pivots = pivots.join(unsettled, "region").select("region", "p")
        chosen = pivots.select("region", F.col("p.unit").alias("unit"), F.lit(True).alias("is_pivot"))
        members = stage_table(members.join(unsettled, "region").join(chosen, ["region", "unit"], "left"), "members")
        sizes = F.col("n_shingles") + F.col("p.n_shingles")
        small, large = F.least("n_shingles", "p.n_shingles"), F.greatest("n_shingles", "p.n_shingles")
        able = ((F.col("component") != F.col("p.component")) & (100 * small >= PERCENT * large)
                & ((100 + PERCENT) * F.least("common", "p.common") >= PERCENT * sizes)
                # Two pivots meet once.
                & (F.col("is_pivot").isNull() | (F.col("unit") < F.col("p.unit"))))
        if not first_step:
            # Two members share what both share with the first pivot at most, and of the rest what others have too.
            most = F.least("shared", "p.shared") + F.least(F.col("common") - F.col("shared"),
                                                           F.col("p.common") - F.col("p.shared"))
            measured = F.col("shared").isNotNull() & F.col("p.shared").isNotNull()
            able = (able & (~measured | ((100 + PERCENT) * most >= PERCENT * sizes))
                    & F.coalesce(F.abs(F.col("gap") - F.col("p.gap")) <= reach, F.lit(True)))
        pairs = members.join(pivots, "region").where(able)
        compared = stage_table(_compare(pairs.select(
            F.greatest("unit", "p.unit").alias("unit"), F.least("unit", "p.unit").alias("pivot")).distinct(), sets),
            "compared")
        new = compared.where("linked").select(F.col("unit").alias("a"), F.col("pivot").alias("b"))
        merging = not new.isEmpty()
        if merging:
            links = new if links is None else links.unionByName(new)
            groups = components(links)
        rest = members.where("is_pivot is null").drop("is_pivot")
        if first_step:
            gaps = compared.select("unit", "pivot", "shared", F.col("distance").alias("gap"))
            either = gaps.union(gaps.select("pivot", "unit", "shared", "gap"))
            first = pivots.select("region", F.col("p.unit").alias("pivot"))
            rest = (rest.join(first, "region").drop("region").distinct()
                    .join(either, ["unit", "pivot"], "left").withColumnRenamed("pivot", "region"))
        if merging:
            named = groups.select(F.col("node").alias("unit"), F.col("component").alias("group"))
            rest = (rest.join(named, "unit", "left")
                    .withColumn("component", F.coalesce("group", "component")).drop("group"))
        members = stage_table(rest, "members")
        pivots_at_once *= 8 if first_step else 64


def duplicate_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links.

    Documents link at a Jaccard similarity of 0.8 or more of their sets of five-word
    shingles, A-Z lower-cased.  Empty and null texts link with nothing.  Rows without
    an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed_docs = stage_table(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, regions array<long>"), "signatures")
    # Documents with equal sets are one unit from here on, named by the smallest doc_id.
    units = stage_table(signed_docs.where("n_shingles > 0").groupBy("set_a", "set_b")
                        .agg(F.min("doc_id").alias("unit")), "units")
    member_of = stage_table(signed_docs.join(units, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("unit")).otherwise(F.col("doc_id")).alias("unit"),
        F.when(F.col("doc_id") == F.col("unit"), F.col("regions")).alias("regions")), "units-of-documents")

    cells = member_of.select("unit", "n_shingles", F.explode("regions").alias("region"))
    shared = cells.groupBy("region").agg(F.min("unit").alias("a"), F.max("unit").alias("b")).where("a < b")
    regions = stage_table(shared.select("region"), "shared-regions")
    members = stage_table(cells.join(regions, "region").select("unit").distinct(), "units-in-regions")
    sets = stage_table(docs.join(members.withColumnRenamed("unit", "doc_id"), "doc_id")
                       .select("doc_id", "text").mapInArrow(_sets, "unit long, shingles array<long>"), "shingle-sets")
    # A document that shares too little with all others together links with none.
    able = (member_of.where("regions is not null").select("unit", "n_shingles", "regions")
            .join(stage_table(_shared_sizes(sets), "shared-sizes"), "unit")
            .where(100 * F.col("common") >= PERCENT * F.col("n_shingles")))
    dealt = able.select("unit", "n_shingles", "common", F.explode("regions").alias("region")).join(regions, "region")
    groups = _join_regions(stage_table(dealt, "members"), sets)
    if groups is None:
        return member_of.select("doc_id", "n_shingles", F.col("unit").alias("component_id"))
    return member_of.join(groups.withColumnRenamed("node", "unit"), "unit", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "unit").alias("component_id"))
