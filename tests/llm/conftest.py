import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, blank, repeated and long texts, and columns named as results are."""
    words = " ".join(f"w{i}" for i in range(40))
    rows = [
        (1, words, "a"), (2, words, "a"), (3, words.replace("w39", "other"), "b"), (4, None, "a"), (5, "", None),
        (6, " \n\t ", "a"), (7, "short text", "a"), (7, "short text", "a"), (None, words, "a"),
        (8, "long " * 30000, "b"), (9, "É" * 70000, "b"),
    ]
    schema = "doc_id long, text string, source string, shard int, row int, id string, score string, n_words int"
    return spark.createDataFrame([(*r, 1, 2, "x", "y", 3) for r in rows], schema)
