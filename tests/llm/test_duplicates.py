"""Exact, near and passage duplicates against plain Python over all documents or pairs."""

import hashlib
from collections import defaultdict

import pytest

from flagrun.llm.exact_names import duplicate_groups
from flagrun.llm.near_duplicates import duplicate_components
from flagrun.llm.substrings import WINDOW, remove_repeats


def lowered(text):
    return (text or "").encode().lower()


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lowered(text)].append(doc_id)
    return {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(text).hexdigest())
            for text, ids in groups.items() for d in ids}


def expected_components(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = lowered(text).split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(d, len(sets[d]), root(d)) for d in ids}


def expected_rest(texts):
    first, out = {}, set()
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        starts = [tuple(words[i:i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
        gone = {j for i, w in enumerate(starts) if first.get(w, doc_id) < doc_id for j in range(i, i + WINDOW)}
        for window in starts:
            first.setdefault(window, doc_id)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.add((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


OPERATORS = [
    (duplicate_groups, expected_groups, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    (duplicate_components, expected_components, ["doc_id", "n_shingles", "component_id"]),
    (remove_repeats, expected_rest, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
]


@pytest.mark.parametrize("operator,expected,columns", OPERATORS)
def test_odd_texts(odd_docs, odd_texts, operator, expected, columns):
    rows = operator(odd_docs).select(columns).collect()
    assert len(rows) == len(odd_texts)
    assert {tuple(r) for r in rows} == expected(odd_texts)


@pytest.mark.parametrize("operator,expected,columns", OPERATORS)
def test_documents(real_docs, real_texts, operator, expected, columns):
    rows = operator(real_docs).select(columns).collect()
    assert len(rows) == len(real_texts)
    assert {tuple(r) for r in rows} == expected(real_texts)


@pytest.mark.parametrize("operator,expected,columns", OPERATORS)
def test_empty_table(no_docs, operator, expected, columns):
    assert operator(no_docs).select(columns).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()}
    assert groups == {(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}
    assert [(r.doc_id, r.component_id) for r in duplicate_components(docs).collect()] == [(5, 5)] * 2
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0] * 5


def test_many_near_copies_form_one_group(spark):
    """Each text links with its neighbours only; the chain still is one group."""
    words = [f"v{i}" for i in range(400)]
    rows = [(i, " ".join(words[4 * i:4 * i + 200])) for i in range(45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in duplicate_components(docs).collect()} == expected_components(dict(rows))
