"""Spelling variants: words one edit apart, found by composing automata.

The vocabulary becomes the smallest automaton that accepts it.  Composed with a
transducer that makes exactly one edit, and with the automaton again, it accepts just
the pairs of words that are one edit apart.  The edit leaves one half of a word as it
is, so the composition starts from the state that this half leads to: words that share
a half form a partition of their own.  Partitions that are too large are halved again.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.llm.words import pieces
from flagrun.session import stage_table

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Words compared: their least length and number of occurrences.
MIN_LENGTH, MIN_COUNT = 5, 3
#: A form occurs at least this many times as often as its variant.
FORM_FACTOR = 2
#: Words of one partition; larger ones are split until one letter is left to differ.
PARTITION_WORDS = 1000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
PARTITION = ["size", "head_length", "tail_length", "head", "tail"]


def words_of(text: str | None) -> list[str]:
    """The words of a text, A-Z lower-cased."""
    return WORD.findall((text or "").encode().lower().decode())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])
        counts.clear()
        return out

    for piece in pieces(batches):
        for text in piece.column("text"):
            counts.update(words_of(text.as_py()))
        if len(counts) > COUNTED_WORDS:
            yield batch()
    yield batch()


def word_counts(docs: DataFrame) -> DataFrame:
    """word and its occurrences n over all texts; null texts have none."""
    return (docs.select("text").mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def acceptor(words: list[str]) -> list[tuple[bool, dict[str, int]]]:
    """The smallest automaton that accepts sorted, distinct words, as (final, arcs) by state.

    The last state is the initial one.
    """
    states: list[tuple[bool, dict[str, int]]] = []
    known: dict[tuple, int] = {}
    path, last = [(False, {})], ""

    def close(depth: int) -> None:
        """States deeper than this are complete: equal ones become one."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, *arcs.items())
            if key not in known:
                known[key] = len(states)
                states.append((final, arcs))
            path[-1][1][last[len(path) - 1]] = known[key]

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        path += [(at == len(word), {}) for at in range(shared + 1, len(word) + 1)]
        last = word
    close(0)
    # Only the first word can be empty.
    return [*states, (bool(words) and not words[0], path[0][1])]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of the words that differ by one inserted, deleted or replaced letter.

    States of the composition are pairs of the vocabulary's states.  Before the edit
    both are the same; after it they only follow equal letters.  A pair may come twice.
    """
    states = acceptor(sorted(set(words)))

    def endings(x: int, y: int) -> Iterator[str]:
        """What leads from both states to a final one."""
        ahead = [(x, y, "")]
        while ahead:
            x, y, done = ahead.pop()
            (x_final, x_arcs), (y_final, y_arcs) = states[x], states[y]
            if x_final and y_final:
                yield done
            ahead += [(x_arcs[c], y_arcs[c], done + c) for c in x_arcs.keys() & y_arcs.keys()]

    ahead = [(len(states) - 1, "")]
    while ahead:
        state, done = ahead.pop()
        arcs = list(states[state][1].items())
        for i, (letter, after) in enumerate(arcs):
            ahead.append((after, done + letter))
            for end in endings(after, state):
                yield done + letter + end, done + end
            for other, after_other in arcs[i + 1:]:
                for end in endings(after, after_other):
                    yield done + letter + end, done + other + end


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in batch.to_pylist():
            head, tail = part["head_length"], part["tail_length"]
            # All words share head and tail; only what is between them can differ.
            counts = {w["word"][head:len(w["word"]) - tail]: w for w in part["words"]}
            for pair in one_edit_pairs(list(counts)):
                a, b = sorted((counts[middle] for middle in pair), key=lambda w: w["word"])
                found.append((a["word"], a["n"], b["word"], b["n"]))
        columns = zip(*found) if found else [[]] * 4
        kinds = [pa.string(), pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                         ["a", "a_n", "b", "b_n"])


def _halved(parts: DataFrame) -> DataFrame:
    """Each partition split in two ways: its words share half of the middle before or after the edit."""
    half = F.floor((F.col("size") - F.col("head_length") - F.col("tail_length")) / 2)
    ways = F.array(F.struct((F.col("head_length") + half).alias("h"), F.col("tail_length").alias("t")),
                   F.struct(F.col("head_length").alias("h"), (F.col("tail_length") + half).alias("t")))
    split = parts.select("word", "n", "size", F.explode(ways).alias("way"))
    return split.select(
        "word", "n", "size", F.col("way.h").alias("head_length"), F.col("way.t").alias("tail_length"),
        F.substring("word", F.lit(1), F.col("way.h").cast("int")).alias("head"),
        F.substring("word", (F.length("word") - F.col("way.t") + 1).cast("int"), F.col("way.t").cast("int")).alias("tail"))


def near_words(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """Pairs (a, b) of ``words`` (word, n) that are one edit apart, each once, with a < b."""
    # A word is the longer one of a pair, or shorter by one than its size.
    sizes = F.explode(F.array(F.length("word").cast("long"), F.length("word").cast("long") + 1))
    none = F.lit(0).cast("long")
    parts = words.select("word", "n", sizes.alias("size")).withColumns({"head_length": none, "tail_length": none})
    found = None
    while True:
        parts = stage_table(_halved(parts), "word-partitions")
        large = stage_table(parts.groupBy(PARTITION).count().where(
            (F.col("count") > partition_words) & (F.col("size") - F.col("head_length") - F.col("tail_length") > 1)),
            "large-partitions")
        done = large.isEmpty()
        small = parts if done else parts.join(large, PARTITION, "left_anti")
        pairs = (small.groupBy(PARTITION).agg(F.collect_list(F.struct("word", "n")).alias("words"))
                 .where(F.size("words") > 1).select("head_length", "tail_length", "words")
                 .mapInArrow(_compose, "a string, a_n long, b string, b_n long"))
        found = pairs if found is None else found.unionByName(pairs)
        if done:
            return found.distinct()
        parts = parts.join(large, PARTITION, "left_semi")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last one that forms lead to."""
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        # Each round doubles the way that a word has gone.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage_table(roots.join(further, "root", "left"), "roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts, with the more frequent form it may be a variant of.

    Words are runs of Latin letters with A-Z lower-cased; those with at least five
    letters and three occurrences (``n``) count.  ``n_near`` of them are one inserted,
    deleted or replaced letter away.  ``form`` is the most frequent of these (ties: the
    first in code-point order) if it occurs twice as often at least, else null, with
    ``form_n`` occurrences.  ``root`` is where forms lead from word to word.
    """
    words = stage_table(word_counts(docs).where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)), "words")
    pairs = near_words(words)
    near = F.explode(F.array(
        F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("other"))))
    best = pairs.select(near.alias("p")).groupBy("p.word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct("p.less", "p.other")).alias("best"))
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    named = stage_table(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return named.join(_roots(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
