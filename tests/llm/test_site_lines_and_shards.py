import random
import zlib

from citymesh.llm import shards as S
from citymesh.llm import site_lines as L


def test_lines_are_judged_by_their_site(spark):
    # Made-up sites: "menu" is on every page of a, and on 1 of 40 pages of b.
    rows = [(f"a{i}", "a", f"menu\npage {i}\n\n menu ") for i in range(20)]
    rows += [(f"b{i}", "b", f"page {i}" + ("\nmenu" if i == 0 else "")) for i in range(40)]
    rows += [(f"c{i}", "a", "the same page") for i in range(30)] + [("n", None, None), ("e", "a", ""), ("m", "a", "menu")]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    got = {r.doc_id: r.text for r in L.drop_boilerplate_lines(docs).collect()}
    assert len(got) == len(rows)
    assert (got["a3"], got["b0"], got["c1"], got["n"], got["e"], got["m"]) == (
        "page 3\n", "page 0\nmenu", "the same page", None, "", "")


def test_line_dedup_of_odd_rows(odd_docs):
    out = L.drop_boilerplate_lines(odd_docs)
    assert out.columns == odd_docs.columns and out.exceptAll(odd_docs).count() == 0 and out.count() == odd_docs.count()
    assert L.drop_boilerplate_lines(odd_docs.limit(0)).count() == 0


def test_shards_are_contiguous_and_balanced(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    got = sorted(tuple(r) for r in S.assign_shards(docs).collect())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert [(i, size, crc) for i, size, crc, _, _ in got] == [(i, len(t) + 1, zlib.crc32(t)) for i, t in sorted(texts.items())]
    parts = [[r for r in got if r[3] == k] for k in range(16)]
    assert [r for part in parts for r in part] == got
    assert all([r[4] for r in part] == list(range(len(part))) for part in parts)
    sizes = [sum(r[1] for r in part) for part in parts]
    assert max(sizes) - min(sizes) <= 2 * max(r[1] for r in got)


def test_shards_of_odd_rows(odd_docs):
    assert S.assign_shards(odd_docs, 4).count() == odd_docs.count()
    assert S.assign_shards(odd_docs.limit(0)).count() == 0


def test_boilerplate_equals_plain_counting(spark):
    # Made-up sites of different sizes, all with the line "menu" on every page.
    rng = random.Random(3)
    rows = []
    for site, pages in [("one", 1), ("two", 2), ("three", 3), ("four", 4), ("six", 6), ("many", 70), (None, 12)]:
        for page in range(pages):
            lines = [f"own {site} {page}", "", "menu", *(f"line {rng.randrange(12)}" for _ in range(2))]
            rows += [(site, "\n".join(lines))] * rng.choice([1, 1, 3])
    texts = {site: {t for s, t in rows if s == site} for site, _ in rows}
    expected = set()
    for site, text in rows:
        kept = []
        for line in text.split("\n"):
            pages, n = sum(line in t.split("\n") for t in texts[site]), len(texts[site])
            enough = pages >= 5 or (pages == n and n >= 3)
            if not (line and enough and 100 * pages > 10 * n):
                kept.append(line)
        expected.add((site, text, "\n".join(kept)))
    docs = spark.createDataFrame([(s, t, t) for s, t in rows], "source string, original string, text string")
    got = L.drop_boilerplate_lines(docs).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
    changed = {r.source for r in got if r.text != r.original}
    assert changed == {"three", "four", "six", "many", None}
