"""The language model against counting in plain Python."""

import math
from collections import Counter

import pytest

from flagrun.llm import backoff


def expected_scores(rows):
    """rows: (doc_id, text, held_out).  Word pairs interpolated with words."""
    tokens = {d: [*(text or "").encode().lower().split(), None] for d, text, _ in rows}
    singles, pairs = Counter(), Counter()
    for d, _, held_out in rows:
        if not held_out:
            singles.update(tokens[d])
            pairs.update(zip(["start", *tokens[d]], tokens[d]))
    total, distinct, starts = sum(singles.values()), len(singles), singles[None]
    out = {}
    for d, _, held_out in rows:
        base = score = known = 0
        for before, token in zip(["start", *tokens[d]], tokens[d]):
            chance = (singles[token] + 0.5) / (total + 0.5 * (distinct + 1))
            known += singles[token] > 0
            base += math.log10(chance)
            seen = starts if before == "start" else singles[before]
            if seen:
                chance = (1 - backoff.FAILURE) * pairs[before, token] / seen + backoff.FAILURE * chance
            score += math.log10(chance)
        out[d] = (held_out, len(tokens[d]), known, total, pytest.approx(base), pytest.approx(score))
    return out


def scores(docs):
    return {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
            for r in backoff.score(docs).collect()}


@pytest.mark.parametrize("block_bytes", [16 << 20, 20_000])
def test_equals_counting(spark, odd_docs, odd_texts, monkeypatch, block_bytes):
    """Whether all documents share one block or are spread over several."""
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    rows = [(d, text, d % 2 == 0) for d, text in odd_texts.items()]
    assert scores(odd_docs) == expected_scores(rows)


def test_beats_word_frequencies_on_held_out_documents(real_docs):
    rows = backoff.score(real_docs.selectExpr("doc_id", "text", "doc_id % 5 = 1 as held_out")).collect()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_empty_table(no_docs):
    assert backoff.score(no_docs).count() == 0
