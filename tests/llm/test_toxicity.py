import random

from citymesh.llm import toxicity as X


def _texts(n, seed):
    """Made-up texts; in a third of them one sentence has a word that stands for an insult."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lines = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(rng.randrange(1, 9))]
        if i % 3 == 0:
            k = rng.randrange(len(lines))
            lines[k] += rng.choice([" badone", " Awfulness", " awfulest"])
        rows.append((i, ". ".join(lines), int(i % 3 == 0)))
    return rows


def test_finds_unseen_toxic_texts_and_their_sentences(spark, odd_docs):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(_texts(600, 1), schema)
    model = X.train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    rows = _texts(200, 2)
    got = {r.doc_id: r for r in X.score(spark.createDataFrame(rows, schema), model).collect()}
    assert sum((got[i].score >= 0.5) == toxic for i, _, toxic in rows) >= 195
    text = {i: t for i, t, _ in rows}
    found = [text[i][s.start : s.end].lower() for i, r in got.items() for s in r.sentences]
    assert found and all("." not in s for s in found)
    assert sum("badone" in s or "awful" in s for s in found) >= 0.95 * len(found)
    odd = X.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if r.doc_id in (4, 5, 6)} == {0.0}


def test_without_labels_nothing_is_toxic(spark, odd_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(null as int) toxic")
    for model in (X.train(odd_docs, labels), X.train(odd_docs.limit(0), labels.limit(0))):
        assert max(r.score for r in X.score(odd_docs, model).collect()) < 0.5
    assert X.score(odd_docs.limit(0), model).count() == 0


def test_score_is_the_noisy_or_of_its_sentences(spark):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(_texts(600, 1), schema)
    model = X.train(known, known)
    texts = {i: t for i, t, _ in _texts(40, 3)}
    rows = [(i, t) for i, t in texts.items()] + [(1000 * (i + 1) + k, s) for i, t in texts.items() for k, s in enumerate(t.split(". "))]
    got = {r.doc_id: r.score for r in X.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for i, text in texts.items():
        harmless = 1.0
        for k in range(len(text.split(". "))):
            harmless *= 1 - got[1000 * (i + 1) + k]
        assert abs(got[i] - (1 - harmless)) < 1e-9
