import random

import pytest

from citymesh.llm import near_duplicates as N


def _sets(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [(t or "").translate(lower).split() for t in texts]
    return [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]


def _expected(texts):
    """Components and link counts by comparing every pair."""
    sets = _sets(texts)
    label, links = list(range(len(texts))), [0] * len(texts)
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
        a, b = sorted((label[i], label[j]))
        label = [a if x == b else x for x in label]
    return {i: (len(s), label[i], links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [512, 8])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK_TEXTS", block)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c d e"]
    for family in range(4):
        base = [f"{family}x{rng.randrange(10**6)}" for _ in range(60 + 40 * family)]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    got = N.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == _expected(texts)


def test_short_texts_with_frequent_shingles_link(spark):
    texts = [
        " ".join([*(f"{size}x{i}" for i in range(size - 1)), f"last{variant}"])
        for size in range(5, 15) for variant in range(24)
    ]
    got = N.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == _expected(texts)


def test_odd_rows_and_kept_documents(odd_docs):
    got = {(r.doc_id, r.component_id) for r in N.group_near_duplicates(odd_docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9)}
    kept = N.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert N.group_near_duplicates(odd_docs.limit(0)).count() == 0


def test_different_texts_with_one_id_are_kept(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (1, b), (2, b + " more"), (3, a + " more"), (3, c), (4, "short"), (4, "short"), (5, None), (5, "")]
    kept = N.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, a), (1, b), (3, c), (4, "short"), (5, None), (5, "")} and len(kept) == 6
