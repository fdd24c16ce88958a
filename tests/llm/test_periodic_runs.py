import hashlib
import random
import re

from citymesh.llm.periodic_runs import find_periodic_runs, summarize_runs


def _plain(text):
    """(runs, collapsed text) by comparing all words at every distance."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            first = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - first >= max(12, 2 * q):
                found.setdefault((first, i + q), q)
            i += 1
    runs = sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    """Made-up texts: random words of small and large vocabularies, with loops, broken loops and loops in loops."""
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "a " * 11, "a " * 12, "a b " * 6 + "a", "x " + "a b c d e f g " * 2 + "a y", "É é " * 9, "long " * 30000]
    for _ in range(150):
        n, kinds = rng.choice([20, 60, 200]), rng.choice([1, 2, 3, 8, 500])
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 2))
        words[a:] = [words[a + (i - a) % p] for i in range(a, n)]
        if rng.random() < 0.4:
            words[rng.randrange(n)] = "other"
        texts.append(rng.choice([" ", "\n", "  "]).join(words * rng.choice([1, 1, 3])))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    found = find_periodic_runs(docs)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    want = {i: _plain(t) for i, t in enumerate(texts) if t is None or len(t) < 100000}
    want[8] = [(0, 30000, 1)], "long"
    assert got == want
    for r in summarize_runs(found).collect():
        runs, text = want[r.doc_id]
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert r.n_runs == len(runs)
        assert (r.start, r.length, r.period) == (best or (None, None, None))
        assert r.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_an_empty_table(spark, odd_docs):
    rows = find_periodic_runs(odd_docs)
    assert rows.count() == odd_docs.count()
    assert find_periodic_runs(odd_docs.limit(0)).count() == 0
