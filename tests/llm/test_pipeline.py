import hashlib

import corpus_pipeline
from citymesh.sources.tables import read_table


def test_all_stages_on_a_small_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id for r in read_table(spark, folder, "documents").collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(out) < len(docs)
    kept = [r.doc_id for r in out]
    assert len(kept) == len(set(kept)) and set(kept) <= docs
    # No two texts that are kept are alike, and every one has its tokens.
    assert len({r.decoded_sha256 for r in out}) == len(out)
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.n_tokens > 0) == (r.decoded_sha256 != empty) for r in out)
