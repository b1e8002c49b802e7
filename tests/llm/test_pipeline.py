"""The whole pipeline on made-up documents."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from propflow.llm.byte_bpe import default_vocabulary


def test_stages_take_effect(spark, tmp_path):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(80))
    rows = [(1, text(1)), (2, text(1)), (3, text(1) + " more"), (4, "too short"), (5, None),
            (6, text(2) + " write to jo@example.com now"), (7, "### " * 90), (8, text(3))]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[p.doc_id].append(p)
    library = Tokenizer.from_file(default_vocabulary())
    texts = {d: library.decode(np.frombuffer(b"".join(p.ids for p in sorted(ps, key=lambda p: p.start)), "<u4")[:-1].tolist())
             for d, ps in pieces.items()}
    assert texts == {1: text(1), 6: text(2) + " write to <email> now", 8: text(3)}
