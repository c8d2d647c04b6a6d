import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, start long, name string, held_out boolean"


def _passage(seed: int, words: int) -> list[str]:
    """Made-up words, different for each seed."""
    return [f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(words)]


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: empty, blank, short, repeated, nearly repeated, long, and sharing passages."""
    base, shared = _passage(1, 300), _passage(2, 70)
    near = [*base[:150], "changed", *base[151:]]
    nearer = [*near[:280], "again", *near[281:]]
    texts = [None, "", " \t\n", "one", "One", "one two three four", "ONE two three  four", "É é ß",
             " ".join(base), " ".join(base).upper(), " ".join(near), " ".join(nearer), "\n".join(base),
             " ".join([*_passage(3, 90), *shared, *_passage(4, 60)]),
             " ".join([*_passage(5, 30), *shared, *_passage(6, 20)]),
             " ".join([*shared[:60], *_passage(7, 20), *shared]), " ".join(["the"] * 400), " ".join(["the"] * 130),
             " ".join(_passage(8, 9000)), " ".join(_passage(8, 9000)), " ".join(_passage(9, 49)), " ".join(shared[:50]),
             "x" * 5000, "x" * 4096, "x" * 8192, "a b c d", "word, word. word; (word)"]
    return {i * 3 + 1: text for i, text in enumerate(texts)}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with further columns, some of whose names the operators use themselves."""
    rows = [(i, text, None, 7, "n", i % 2 == 0) for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def real_texts(spark, small_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


@pytest.fixture(scope="session")
def real_docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
