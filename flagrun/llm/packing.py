"""Pack documents into training sequences of equal length and even attention cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flagrun.llm.encoding import encoder
from flagrun.llm.words import pieces

SEQUENCE_TOKENS = 4096
#: Tokens packed together: 16 MB of ids in memory, and less than one sequence of padding.
GROUP_TOKENS = 4 << 20
#: Sequences looked at, from the cheapest up, before a piece is cut.
LOOK = 32

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def attention_cost(length: int, linear: float = 4096.0) -> float:
    """Relative cost of attending within a piece: a linear part and a quadratic one."""
    return linear * length + float(length) * length


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place pieces in as few sequences as can hold them.

    Longest first, each piece goes to the cheapest sequence with room for all of it;
    if none of the cheapest has, it is cut and fills the emptiest of them.
    Returns (piece, start within it, length, sequence, offset).
    """
    used = [0] * -(-sum(lengths) // capacity)
    queue = [(0.0, i) for i in range(len(used))]  # cost and number of each open sequence
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            tight = []
            while queue and capacity - used[queue[0][1]] < left and len(tight) < LOOK:
                tight.append(heapq.heappop(queue))
            if queue and capacity - used[queue[0][1]] >= left:
                cost, at = heapq.heappop(queue)
            else:
                cost, at = min(tight, key=lambda entry: used[entry[1]])
                tight.remove((cost, at))
            for entry in tight:
                heapq.heappush(queue, entry)
            take = min(left, capacity - used[at])
            placed.append((piece, start, take, at, used[at]))
            used[at] += take
            start, left = start + take, left - take
            if used[at] < capacity:
                heapq.heappush(queue, (cost + attention_cost(take), at))
    return placed


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every token of every document in one piece of one sequence.

    doc_tokens counts the closing token; null text counts as empty, and such a
    document is its closing token alone.  Documents are packed within the partition
    that holds them, so nothing is shuffled, and a lost task packs the same again.
    Rows that repeat are packed as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence, waiting, tokens
            rows = []
            for piece, start, length, at, offset in assign([p[3] for p in waiting]):
                doc_id, ids, begin, _, total = waiting[piece]
                crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                rows.append((doc_id, begin + start, length, crc, total, next_sequence + at, offset))
            next_sequence += -(-tokens // SEQUENCE_TOKENS)
            waiting, tokens = [], 0
            columns = np.array(rows, dtype=object).reshape(-1, 7).T
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in pieces(batches):
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")),
                                    strict=True):
                ids = words.encode(text)
                total = len(ids) // 4
                # Longer documents come as full sequences and a remainder.
                for begin in range(0, total, SEQUENCE_TOKENS):
                    part = ids[4 * begin:4 * (begin + SEQUENCE_TOKENS)]
                    waiting.append((doc_id, part, begin, len(part) // 4, total))
                    tokens += len(part) // 4
                    if tokens >= GROUP_TOKENS:
                        yield flush()
        if waiting:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
