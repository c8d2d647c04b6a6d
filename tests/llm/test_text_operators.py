"""Packing, token lengths, pseudonyms, notices, benchmark search and the quality sample."""

import os
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from flagrun.llm import (decontamination, encoding, licenses, packing, pseudonyms, resampling, token_lengths)
from flagrun.llm.encoding import tokenizer_path

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def tokenizer_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t in texts.items()}


@needs_tokenizer
def test_cached_words_give_the_tokenizers_ids(real_texts, odd_texts):
    """Invented signs, contractions, special tokens and scripts beside the documents."""
    signs = ["it's we'll x.. ...x a.b. e.g., 'S.", "<|endoftext|> A<|startoftext|>.", "İstanbul ΑΣ Σ. ﬁ ½ ①", "é. ÉA",
             "a b c.", "don't. 12,345.", "日本語。テスト", "\u0000 \x1f.", "🙂, 🙂."]
    texts = {**real_texts, **{-d: t for d, t in odd_texts.items()}, **{10**6 + i: t for i, t in enumerate(signs)}}
    words = encoding.WordEncoder(tokenizer_path())
    for d, ids in tokenizer_ids(texts).items():
        assert np.frombuffer(words.encode(texts[d]), "<u4").tolist() == ids, texts[d][:80]


def check_packing(rows, ids):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(ids)
    for doc_id, own in by_doc.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            piece = np.array(ids[doc_id][r.start:r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids[doc_id]), zlib.crc32(piece))
            at += r.length
        assert at == len(ids[doc_id])
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS
    return len(by_sequence) * packing.SEQUENCE_TOKENS / sum(map(len, ids.values()))


@needs_tokenizer
def test_each_token_lies_in_one_piece(odd_docs, odd_texts, real_docs, real_texts, no_docs):
    check_packing(packing.pack(odd_docs, tokenizer_path()).collect(), tokenizer_ids(odd_texts))
    padded = check_packing(packing.pack(real_docs.coalesce(1), tokenizer_path()).collect(), tokenizer_ids(real_texts))
    assert padded < 1.03
    assert packing.pack(no_docs, tokenizer_path()).count() == 0


def test_sequences_cost_about_the_same():
    lengths = [50 + (i * i * 37) % 1900 for i in range(3000)]
    costs, placed = defaultdict(float), packing.assign(lengths)
    for _, _, length, sequence, _ in placed:
        costs[sequence] += packing.attention_cost(length)
    assert max(costs.values()) < 1.6 * np.mean(list(costs.values()))
    assert len(placed) < len(lengths) + len(costs)  # less than one cut for each sequence


@needs_tokenizer
def test_context_limits(real_docs, real_texts, odd_docs, odd_texts, no_docs):
    for docs, texts in ((real_docs, real_texts), (odd_docs, odd_texts)):
        sizes = np.array([len(ids) for ids in tokenizer_ids(texts).values()])
        rows = token_lengths.context_limits(docs, tokenizer_path()).collect()
        assert sorted(r.n_tokens for r in rows) == sorted(set(sizes.tolist()))
        for r in rows:
            kept = int(np.minimum(sizes, r.n_tokens).sum())
            assert (r.documents, r.longer) == ((sizes == r.n_tokens).sum(), (sizes > r.n_tokens).sum())
            assert (r.tokens_kept, r.tokens_cut) == (kept, sizes.sum() - kept)
            assert r.quantile == pytest.approx((sizes <= r.n_tokens).mean())
    assert token_lengths.context_limits(no_docs, tokenizer_path()).count() == 0


# Invented personal data: none of these belongs to anyone.
PRIVATE = ["4539 1488 0343 6467", "4539148803436467", "1988-02-29", "29/02/1988", "12/31/1999", "10.200.3.44",
           "+1 (555) 010-7788", "555-010-7788", "555.010.7788", "1-555-010-7788",
           "jo.doe7@mail.example.com", "078-05-1120", "0123456789abcdef0123456789abcdef01234567",
           "0123456789ABCDEF0123456789ABCDEF01234567", "0123456789abcdef0123456789ABCDEF01234567"]
INVALID = ["4539 1488 0343 6468", "1987-02-29", "13/31/1999", "02/30/1999", "300.1.2.3", "666-05-1120", "555-010-77889"]


@pytest.mark.parametrize("value", PRIVATE)
def test_pseudonyms_keep_format_and_links(value):
    first, count = pseudonyms.rename_text(f"See {value}, or: {value}", b"key")
    new = first.removeprefix("See ").split(", or: ")
    assert count == 2 and new[0] == new[1] != value
    # The pseudonym is a valid value of the same format itself.
    assert pseudonyms.rename_text(new[0], b"key")[1] == 1
    assert pseudonyms.rename_text(value, b"other")[0] != new[0]


def test_secrets_keep_their_case():
    lower, upper, mixed = (pseudonyms.rename_text(value, b"key")[0] for value in PRIVATE if len(value) == 40)
    assert lower == lower.lower() and upper == upper.upper() != lower and mixed not in (mixed.lower(), mixed.upper())


def test_days_keep_their_links_in_each_order():
    new = {}
    for day in (date(1999, 1, 1) + timedelta(days=i) for i in range(365)):
        texts = {order: day.strftime(order) for order in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")}
        new |= {text: pseudonyms.rename_text(text, b"key")[0] for text in texts.values()}
        if day.day > 12:  # else the last one reads as another day
            assert len({datetime.strptime(new[text], order) for order, text in texts.items()}) == 1
    assert len(set(new.values())) == len(new)


def test_invalid_numbers_stay():
    text = "; ".join(INVALID)
    assert pseudonyms.rename_text(text, b"key") == (text, 0)


def test_permutation_is_exact():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, b"key", "n") for i in range(size)) == list(range(size))


def test_pseudonyms_of_odd_texts(odd_docs, odd_texts, no_docs):
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(odd_docs, b"key").collect()} == odd_texts
    assert pseudonyms.pseudonymise(no_docs, b"key").count() == 0


def test_license_notices(spark, odd_docs, no_docs):
    texts = {1: "Some words.\nReleased under the MIT License.\nMore.", 2: "A. Licensed under the Apache License, Version 2.0. B",
             3: "We got our licence to drive yesterday and had permission to go.", 4: None, 5: "All rights reserved.",
             6: licenses.NOTICES["MIT-grant"].replace("software and", "program and").replace(" of charge", "\nof charge"),
             7: "Licensed under CC BY-NC 4.0.", 8: "Licensed under CC BY 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = licenses.license_notices(docs).collect()
    assert {(r.doc_id, r.license) for r in rows} == {
        (1, "MIT"), (2, "Apache-2.0"), (5, "proprietary"), (6, "MIT-grant"), (7, "CC-BY-NC-4.0"), (8, "CC-BY-4.0")}
    assert [r.differences for r in rows if r.doc_id == 6] == ["software -> program"]
    assert licenses.license_notices(odd_docs).count() == licenses.license_notices(no_docs).count() == 0


@pytest.mark.parametrize(("text", "expected"), [
    ("This project is licensed under the Apache License, Version 2.0.", [(16, "Apache-2.0", "")]),
    ("This project is licensed under the MIT License.", [(16, "MIT", "released -> licensed")]),
    ("Some words; all code here is released under\nthe MIT License, as is the rest.", [(29, "MIT", "")]),
    ("All rights reserved. Some words. All rights\nreserved.", [(0, "proprietary", ""), (33, "proprietary", "")]),
    ("It was released under the new license.", []),
])
def test_notices_within_a_line(text, expected):
    found = licenses.NoticeScanner(licenses.NOTICES).scan(text)
    assert [(start, name, differences) for start, name, _, differences in found] == expected


GNU_HEADER = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General "
              "Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n"
              "(at your option) any later version.")


@pytest.mark.parametrize(("text", "expected"), [
    (GNU_HEADER.format("", 3), "GPL-3.0-or-later"),
    (GNU_HEADER.format("", 2).replace("software:", "software;"), "GPL-2.0-or-later"),
    (GNU_HEADER.format("Affero ", 3), "AGPL-3.0-or-later"),
    (GNU_HEADER.format("Lesser ", "2.1"), "LGPL-2.1-or-later"),
    ("It is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("Licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
    ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Licensed under the Apache License, Version 7", None),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
     "granted, provided that the above", "ISC-grant"),
])
def test_name_and_version_decide(text, expected):
    found = licenses.NoticeScanner(licenses.NOTICES).scan(f"Some words before. {text} Some words after.")
    assert [name for _, name, *_ in found] == ([expected] if expected else [])


def test_every_notice_is_found_as_itself():
    scanner = licenses.NoticeScanner(licenses.NOTICES)
    for name, notice in licenses.NOTICES.items():
        assert [(n, s) for _, n, s, _ in scanner.scan(f"Words before. {notice} Words after.")] == [(name, 1.0)]


def test_notices_within_long_lines():
    scanner, grant = licenses.NoticeScanner(licenses.NOTICES), licenses.NOTICES["MIT-grant"]
    for before in ("Copyright (c) 2020 Example Inc. ", "word " * 500):
        text = f"{before}{grant}, including without limitation the rights to use, copy, modify and merge it, {'word ' * 500}"
        assert scanner.scan(text) == [(len(before), "MIT-grant", 1.0, "")]


def test_benchmark_matches(spark, odd_docs, no_docs):
    item = " ".join(f"q{i}" for i in range(40))
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, ""), (5, item + " more"), (1, item)],
                                  "item_id long, text string")
    texts = [f"before {item.upper()} after", item.replace("q3 ", "other "), item.replace("q20 ", "x ").replace("q9 ", "y "),
             "a Short  item", item[:60], None, "", "short words item"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert {(0, 1), (0, 5), (1, 1), (3, 2)} <= set(found) and {d for d, _ in found} == {0, 1, 3}
    assert found[0, 1] == (1, 40) and found[3, 2] == (1, 2)
    assert decontamination.benchmark_matches(odd_docs, items).count() == 0
    assert decontamination.benchmark_matches(no_docs, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def shingle_similarity(one, other):
    width = min(5, len(other))
    a, b = (Counter(tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))) for w in (one, other))
    return (a & b).total() / (a | b).total()


def test_benchmark_matches_equal_a_comparison_of_all_windows(spark):
    """Invented items of 12 to 90 words in texts that change, drop, repeat and reorder their parts."""
    rng = np.random.default_rng(3)
    items = [[f"v{w}" for w in rng.integers(0, 400, size)] for size in rng.integers(12, 90, 30)]
    texts = []
    for i in range(240):
        words = list(items[i % 30])
        cut = int(rng.integers(1, len(words)))
        if i % 3 == 0:
            words = words[cut:] + words[:cut]
        for _ in range(i % 4):
            words[int(rng.integers(len(words)))] = "other"
        if i % 5 == 0:
            del words[cut - 1]
        texts.append([*items[(i * 7) % 30][:i % 9], *words, *(f"x{w}" for w in range(i % 50))])
    expected = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items)
                if any(shingle_similarity(text[at:at + len(item)], item) >= 0.8
                       for at in range(max(len(text) - len(item), 0) + 1))}
    docs, benchmark = (spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{key} long, text string")
                       for key, rows in (("doc_id", texts), ("item_id", items)))
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == expected and 60 < len(expected) < 240
    assert any(doc_id % 3 == 0 for doc_id, _ in expected)


def test_quality_sample_finds_held_out_bad_documents(spark, small_dir):
    """Half of the labels are learned from, the other half judged."""
    folder = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = resampling.resample(docs, labels.where("doc_id % 2 = 0"))
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").selectExpr(
        "kept", "quality = 1 and toxic = 0 as good").collect()
    assert np.mean([r.kept for r in rows if r.good]) > 0.97
    assert np.mean([r.kept for r in rows if not r.good]) < 0.2


def test_quality_sample_of_odd_tables(spark, odd_docs, odd_texts, no_docs):
    schema = "doc_id long, quality int, toxic int"
    none = spark.createDataFrame([], schema)
    odd = spark.createDataFrame([(1, None, 0), (None, 1, 0), (4, 1, 0), (4, 1, 0), (7, 0, 1)], schema)
    assert {(r.doc_id, r.kept) for r in resampling.resample(odd_docs, none).collect()} == {(d, True) for d in odd_texts}
    assert resampling.resample(odd_docs, odd).count() == len(odd_texts)
    assert resampling.resample(no_docs, odd).count() == 0
