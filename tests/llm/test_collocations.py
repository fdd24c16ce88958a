import re
from collections import Counter, defaultdict

from citymesh.llm.collocations import mine_collocations


def _plain(docs, least, top):
    """The same collocations by counting every phrase in dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        rows = []
        for phrase, a in count.items():
            inside = any(
                a <= b and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                for longer, b in count.items() if len(longer) > len(phrase) and b >= least
            ) if len(phrase) > 1 and a >= least else True
            if not inside:
                score, k = min((1000 * a * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _texts():
    """Made-up texts with overlapping, nested and cut phrases, tabs, accents and odd languages."""
    parts = ["New York City hall", "new york, city", "a a a a a a", "É é\tÉ é", "one two three four five six", "\r\n", "hall;of fame", "x\x1cy z"]
    return [(lang, " ".join(parts[(i * k + j) % len(parts)] + (". " if (i + j) % 3 == 0 else "") for j in range(9)))
            for i in range(12) for k, lang in enumerate(["en", "fr", None, "en"], 1)] + [("en", None), ("en", ""), (None, "  "), ("de", "!?")]


def test_equals_plain_counting(spark):
    docs = [*_texts(), *_texts()[:5]]
    frame = spark.createDataFrame([(lang, text, "x", 3) for lang, text in docs], "lang string, text string, phrase string, n int")
    for least, top in ((5, 2000), (20, 7)):
        got = sorted(tuple(r) for r in mine_collocations(frame, least=least, top=top).collect())
        assert got and got == _plain(docs, least, top)


def test_a_text_longer_than_a_slice_and_an_empty_table(spark):
    frame = spark.createDataFrame([("en", "round and round it goes " * 400000)], "lang string, text string")
    got = {r.phrase: (r.a, r.n) for r in mine_collocations(frame).collect()}
    assert got["round and round it goes"] == (400000, 2000000)
    assert mine_collocations(frame.limit(0)).count() == 0


def test_counts_beyond_64_bits(spark):
    from citymesh.llm.collocations import score_collocations

    # Made-up counts of a very large corpus.
    rows = [("en", "", 0, 10**14), ("en", "a", 1, 10**9), ("en", "b", 1, 10**9 + 7), ("en", "a b", 2, 10**9 - 1)]
    row = score_collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert row.score == 1000 * (10**9 - 1) * 10**14 // (10**9 * (10**9 + 7))
