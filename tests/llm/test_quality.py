import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from citymesh.llm import quality as Q


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab é|\n\t# ", max_size=60), max_size=40))
def test_measures_equal_a_direct_count(spark, texts):
    rows = list(enumerate([None, *texts]))
    got = Q.measure_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _measures(t) for i, t in rows}


def test_order_does_not_change_the_verdict(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    one, two = (docs.where(Q.cascade(list(rules))).count() for rules in (Q.RULES, Q.RULES[::-1]))
    assert one == two == Q.keep_good_texts(docs).count() == Q.document_quality(spark, sf_dir).where("kept").count()


def test_odd_rows(odd_docs):
    kept = Q.keep_good_texts(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3]
    assert Q.keep_good_texts(odd_docs.limit(0)).count() == 0
