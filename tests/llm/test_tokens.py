import numpy as np
from tokenizers import Tokenizer

from citymesh.llm import byte_bpe as B
from citymesh.llm import token_files as F
from citymesh.llm.near_duplicates import group_near_duplicates
from citymesh.session import fresh_dir


def _ids(value):
    return np.frombuffer(value, "<u4").tolist()


def test_chunked_encoding_equals_the_library(spark):
    texts = ["a'b  c\n\nd 's're  " * 9, "a" * 500 + " b", " " * 300 + "x", "\n\nabc\n\n\n  d" * 20,
             "don't we'll é日本 語123 456!!" * 8, "", None, "x y " * 60, "x y " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(B.default_ranks(), "rb") as file:
        library = B.encoding(file.read())
    for chunk, overlap in ((40, 12), (64, 8), (1 << 15, 1 << 10)):
        got = B.decode_ids(B.encode_texts(docs, chunk=chunk, overlap=overlap)).collect()
        assert {r.doc_id: _ids(r.ids) for r in got} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
        assert all(r.decoded == (texts[r.doc_id] or "").encode() for r in got)


def test_few_texts_are_in_a_worker_at_once(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    texts = docs.where("length(text) < 100")
    plan = B.decode_ids(B._encoded(texts.withColumnRenamed("doc_id", "id"), B._share_ranks(spark, None)))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in steps  # its batches hold thousands of texts
    assert steps.count("encode(") == steps.count("decode(") == 1  # no text is encoded twice


def test_token_files_hold_every_text_in_order(spark, odd_docs):
    tokenizer = Tokenizer.from_file(F.default_tokenizer())
    for by_word in (True, False):
        folder = fresh_dir(spark, "test-tokens")
        F.write_token_files(odd_docs, folder, by_word=by_word)
        got = sorted(F.read_token_files(spark, folder).collect(), key=lambda r: r.start)
        want = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd_docs.collect())
        assert [r.doc_id if r.doc_id is not None else -1 for r in got] == [i for i, _ in want]
        assert [_ids(r.ids) for r in got] == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for _, t in want]
        assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]


def test_empty_tables(spark, odd_docs):
    folder = fresh_dir(spark, "test-tokens")
    F.write_token_files(odd_docs.limit(0), folder)
    assert F.read_token_files(spark, folder).count() == B.encode_texts(odd_docs.limit(0)).count() == 0


def test_long_words_of_two_letters_stay_apart(spark):
    # Two Thue-Morse words, on which polynomial hashes modulo a power of two collide.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(F.default_tokenizer())
    folder = fresh_dir(spark, "test-tokens")
    F.write_token_files(docs, folder, by_word=True)
    got = {r.doc_id: _ids(r.ids) for r in F.read_token_files(spark, folder).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in ((1, one), (2, other))}
    assert {r.component_id for r in group_near_duplicates(docs).collect()} == {1, 2}
