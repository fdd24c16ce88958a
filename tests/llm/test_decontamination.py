import re

from citymesh.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def _expected(text, items, width=13):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        for k in range(max(1, len(own) - width + 1)) if own else ():
            window = own[k : k + width]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_a_direct_search(spark):
    long = " ".join(f"q{i}" for i in range(20))
    items = [(1, long), (2, "Short-One here"), (3, None), (4, "?!"), (5, long), (10, "é Über")]
    texts = [
        None, "", f"Before, {long.upper()} after", "x short one\n\nHERE y", "short one her", " ".join(f"q{i}" for i in range(3, 16)),
        " ".join(f"q{i}" for i in range(3, 15)), "é Über é", f"{long} {long}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (D.AUTOMATON_BYTES, 40):
        got = {r.doc_id: r for r in D.find_benchmark_text(docs, benchmark, automaton_bytes=limit).collect()}
        assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == {i: _expected(t, items) for i, t in enumerate(texts)}
    assert [texts[3][s.start : s.end] for s in got[3].spans] == ["short one\n\nHERE"]
    assert [texts[2][s.start : s.end] for s in got[2].spans] == [long.upper()]


def test_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "short text")], "item_id long, text string")
    kept = D.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    assert D.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert D.drop_contaminated(odd_docs.limit(0), benchmark).count() == 0


def test_a_benchmark_in_several_parts_drops_the_same_rows(spark, monkeypatch):
    # Made-up items and texts; each automaton holds only a few of the items.
    items = spark.createDataFrame([(i, " ".join(f"i{i}w{k}" for k in range(15))) for i in range(30)], "item_id long, text string")
    texts = [(i, " ".join(f"i{i % 40}w{k}" for k in range(2, 15)) + " more words", f"t{i}") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, id string")
    whole = sorted(D.drop_contaminated(docs, items).collect())
    monkeypatch.setattr(D, "AUTOMATON_BYTES", 500)
    assert sorted(D.drop_contaminated(docs, items).collect()) == whole == [t for t in texts if t[0] % 40 >= 30]
