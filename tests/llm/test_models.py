"""The language model and the classifier on held-out texts; the words are made up for these tests."""

import random
from collections import Counter
from math import log10

import pytest

import corpus_pipeline
from namelink.llm import class_lm, toxicity
from namelink.llm.common import saved


def test_base_score_is_exact_and_class_model_is_better(spark, odd_docs, no_docs):
    rng = random.Random(1)
    langs = [[a + b for a in p for b in "aeiou"] for p in ("bdfg", "klmn")]
    rows = [(500 + i, " ".join(rng.choices(langs[i % 2], k=60)), None, None, 0, 0, 0) for i in range(200)]
    docs = odd_docs.union(spark.createDataFrame(rows, odd_docs.schema)).persist()
    training = docs.where("doc_id % 3 != 0")
    count = Counter(w for r in training.collect() for w in class_lm.tokens(r.text))
    total = sum(count.values())
    for head in (200_000, 3):
        got = class_lm.scored(docs, training, classes=8, head=head).collect()
        want = {r.doc_id: class_lm.tokens(r.text) for r in docs.collect()}
        assert len(got) == docs.count()
        for r in got:
            words = want[r.doc_id]
            base = sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
            assert r.base_score == pytest.approx(base)
    held = [r for r in got if r.doc_id and r.doc_id >= 500 and r.doc_id % 3 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_lm.scored(no_docs, no_docs).count() == 0


def test_rare_words_get_classes_from_the_words_around_them(spark):
    rng = random.Random(3)
    frequent = [[f"{c}{i}" for i in range(300)] for c in "pq"]
    rare = [[f"{c}{i}same" for i in range(1500)] for c in "xy"]  # one ending, two kinds of neighbours
    texts = []
    for i in range(6000):
        k = i % 2
        texts.append(" ".join(w for _ in range(6) for w in (rng.choice(frequent[k]), rng.choice(rare[k]))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").persist()
    counts = saved(class_lm.word_counts(docs), "counts")
    ordered = counts.orderBy(class_lm.F.octet_length("word") > 0, class_lm.F.desc("n"), "word")
    for head in (2000, 900):
        labels, _, pairs = class_lm.clustered(docs, ordered.limit(head).toArrow(), 6)
        rows = counts.join(labels, "word").collect()
        assert len(rows) == counts.count() and pairs.sum() == sum(r.n for r in rows)
        kinds = [Counter(r["class"] for r in rows if r.word.startswith(c)) for c in (b"x", b"y")]
        assert sum((kinds[0] & kinds[1]).values()) < 30


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    words = [a + b for a in ("the", "ba", "ko", "mi", "su") for b in ("n", "ra", "te", "lo", "ki")]
    rows = []
    for i in range(900):
        text, toxic = rng.choices(words, k=rng.randrange(3, 120)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), "grumz" + rng.choice(["", "a", "en", "ig"]))
        rows.append((i, " ".join(text), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").persist()


def test_classifier_on_held_out_texts(spark, labelled, odd_docs, no_docs):
    net = toxicity.fit(labelled, labelled.where("doc_id % 5 != 0"))
    rows = toxicity.scored(labelled, net, ["doc_id", "toxic"]).where("doc_id % 5 = 0").collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.scored(odd_docs, net, ["doc_id"]).collect())
    assert toxicity.scored(no_docs, toxicity.fit(no_docs, labelled.limit(0)), ["doc_id"]).count() == 0
    long = spark.createDataFrame([(1, "ban kora " * 80_000 + "grumz grumza grumz")], "doc_id bigint, text string")
    assert toxicity.scored(long, net, ["doc_id"]).first().toxicity >= 0.5


def test_score_does_not_depend_on_texts_around(labelled, monkeypatch):
    rows = labelled.orderBy("doc_id").toPandas()
    net = toxicity.train(rows["text"].tolist(), rows["toxic"].to_numpy())
    opening = "grumz grumza grumzen ban kora"
    for text in ("", "ban kora mite", rows["text"][1]):
        alone = net.scores([text])[0]
        assert alone < 0.5 < net.scores([opening])[0]
        assert net.scores([text, opening])[0] == pytest.approx(alone, abs=1e-5)
        assert net.scores([opening, text])[1] == pytest.approx(alone, abs=1e-5)
    whole = net.scores(rows["text"][:50].tolist())
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert net.scores(rows["text"][:50].tolist()) == pytest.approx(whole, abs=1e-5)


def test_pipeline_keeps_columns_and_takes_odd_rows(spark, labelled, odd_docs, no_docs, tmp_path):
    labelled.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            before, docs = docs.columns, saved(stage(spark, docs, str(tmp_path)), "stage")
            assert docs.columns == before, name
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
