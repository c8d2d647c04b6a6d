import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flagrun.llm.token_files import (END_ID, checksums, encoder, read_token_files, tokenizer_path,
                                     write_token_files)
from flagrun.session import scratch_path


def ids_of(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in texts]


def random_texts(count):
    """Invented strings of words, signs, marks and all kinds of white space."""
    draw = random.Random(7)
    parts = ["word", "Straße", "it's", "don't", "12", "3.5", "...", "!?", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c",
             "\x85", "\xa0", "\u2003", "\u3000", "é", "e\u0301", "漢字", "😀", "<|endoftext|>", "<|", "'", "'S", "_", "\x00"]
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(count)]


def test_cached_chunks_give_the_tokenizers_ids(real_texts, odd_texts):
    texts = [*odd_texts.values(), *random_texts(20000), *list(real_texts.values())[:80]]
    encode = encoder(tokenizer_path()).encode
    for text, ids in zip(texts, ids_of(texts)):
        assert np.frombuffer(encode(text), "<u4").tolist() == ids, text


@pytest.mark.parametrize("which", ["odd", "real"])
def test_round_trip(spark, request, which):
    texts = request.getfixturevalue(f"{which}_texts")
    path = scratch_path(spark, "token-files")
    write_token_files(request.getfixturevalue(f"{which}_docs").repartition(5), path, tokenizer_path())
    tokens = read_token_files(spark, path)
    rows = sorted(tokens.collect())
    expected, start = [], 0
    for i, ids in zip(sorted(texts), ids_of([texts[i] for i in sorted(texts)])):
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in rows] == expected
    sums = {r.doc_id: tuple(r)[1:] for r in checksums(tokens).collect()}
    assert sums == {i: (at, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, at, n, ids in expected}


def test_lookup_by_id_reaches_the_files(spark, real_docs):
    path = scratch_path(spark, "token-files")
    write_token_files(real_docs.limit(50), path, tokenizer_path())
    found = spark.read.orc(path).where("doc_id = 7")
    assert found.count() == real_docs.limit(50).where("doc_id = 7").count()
    assert "EqualTo(doc_id,7)" in found._jdf.queryExecution().toString()


def test_rows_without_id_repeated_ids_and_no_rows(spark, no_docs):
    rows = [(None, "a b"), (None, None), (3, "x"), (3, "x"), (3, "y z"), (1, "")]
    path = scratch_path(spark, "token-files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_path())
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 1, 3, 3, 3]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(6)]
    empty = scratch_path(spark, "token-files")
    write_token_files(no_docs, empty, tokenizer_path())
    assert read_token_files(spark, empty).count() == 0
