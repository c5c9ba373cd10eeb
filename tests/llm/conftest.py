"""Small documents, made up for these tests, with the odd rows that every operator must take."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component bigint, n bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ko", "Tri", "é", "x'll") for b in ("ma", "lu.", "nd", "7", "ß")]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]
    texts += [None, "", " \n\t", "a", texts[0], texts[0], "one\x0btwo\x1cthree four <|endoftext|>", "long " * 30_000]
    rows = [(i, t, "en", (None, "a", "b", "é")[i % 4], None if t is None else len(t), 1, 2) for i, t in enumerate(texts)]
    rows += [(3, texts[3], None, "a", None, None, None), (3, texts[3], None, "a", None, None, None), (None, texts[5], None, None, 0, 0, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
