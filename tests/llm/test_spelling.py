import random
import re
from collections import Counter

import pytest

from flagrun.llm.spelling import near_words, one_edit_pairs, spelling_variants

LETTERS = "abcdefghijklmnopqrstuvwxyzéß÷"


def near(word, letters):
    """All strings one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = {c for w in counts for c in w}
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in near(word, letters) if o in counts)
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        forms[word], rows[word] = form, (n, len(others), counts.get(form))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, forms[w], root(w), *rows[w]) for w in counts}


def made_up_words(count, seed=1):
    """Invented words, many of them near each other, in code-point order."""
    draw = random.Random(seed)
    stems = ["".join(draw.choices(LETTERS[:12], k=draw.randrange(1, 9))) for _ in range(count // 8)]
    words = set(stems)
    while len(words) < count:
        words.add(draw.choice(sorted(near(draw.choice(stems), LETTERS[-15:]))))
    return sorted(words)


def test_pairs_of_the_composition():
    words = ["", "a", *made_up_words(600)]
    known = set(words)
    assert {frozenset(p) for p in one_edit_pairs(words)} == {
        frozenset((w, o)) for w in known for o in near(w, LETTERS) if o in known}


@pytest.mark.parametrize("partition_words", [2, 1000])
def test_pairs_do_not_depend_on_partitions(spark, partition_words):
    words = [w for w in made_up_words(500, seed=2) if len(w) > 1]
    rows = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), partition_words).collect()
    known = set(words)
    assert sorted((r.a, r.b) for r in rows) == sorted(
        (w, o) for w in known for o in near(w, LETTERS) if o in known and w < o)
    assert all((r.a_n, r.b_n) == (len(r.a), len(r.b)) for r in rows)


def test_equals_comparing_all_words(spark, odd_docs, odd_texts, real_docs, real_texts, no_docs):
    for docs, texts in ((odd_docs, odd_texts), (real_docs, real_texts)):
        assert {tuple(r) for r in spelling_variants(docs).collect()} == expected(texts.values())
    assert spelling_variants(no_docs).count() == 0


def test_forms_lead_to_a_root(spark):
    # Invented slips: each word is one letter from the next and half as frequent at most.
    chain = {"colours": 3, "colour": 6, "colou": 12, "colous": 12, "clear": 3, "clean": 5, "x" * 3000: 9, "x" * 2999: 3}
    texts = [" ".join([word.upper() if i % 2 else word] * n) for i, (word, n) in enumerate(chain.items())]
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert (rows["colours"].form, rows["colours"].root, rows["colours"].n_near) == ("colous", "colous", 2)
    assert (rows["colour"].form, rows["colour"].root) == ("colou", "colou")
    assert (rows["clear"].form, rows["clear"].root, rows["clear"].n_near) == (None, "clear", 1)
    assert rows["x" * 2999].form == "x" * 3000
    assert {tuple(r) for r in rows.values()} == expected(texts)
