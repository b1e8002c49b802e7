"""Exact duplicates against grouping the same texts in Python."""

import hashlib
import re
from collections import defaultdict

from propflow.llm import block_names
from propflow.storage import Workspace

# Made-up rows: copies that differ in white space, long texts, repeated rows, a null id.
LONG = "".join(chr(97 + i * i % 26) for i in range(20_000))
ROWS = [(5, "a  b"), (2, "a\tb"), (9, "a b"), (3, None), (4, ""), (7, LONG), (6, LONG), (8, LONG[:-1] + "!"),
        (1, "!" + LONG[1:]), (None, "a b"), (10, "twice"), (10, "twice"), (11, " a b"), (12, "😀" * 4097),
        (13, "😀" * 4097), (14, "a" * 8192), (15, "a" * 4096), (16, "a" * 8192)]


def test_equal_texts_share_the_smallest_id(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, name int")
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = sorted((str(d), min(x for x in ids if x is not None), len(ids),
                   hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids)
    _, marks = block_names.mark_exact_duplicates(docs)
    got = marks.collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    left = block_names.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_names_alone_tell_texts_apart(spark):
    texts = [(i, t or "") for i, (_, t) in enumerate(ROWS)]
    named = block_names.name_texts(spark.createDataFrame(texts, "row long, text string"), Workspace(spark, "names")).collect()
    names = {r.row: (r.level, r.name) for r in named}
    assert len(names) == len(texts) == len(named)
    for i, a in texts:
        for j, b in texts:
            assert (names[i] == names[j]) == (a == b)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert block_names.mark_exact_duplicates(docs)[1].count() == 0
    assert block_names.drop_exact_duplicates(docs).count() == 0


def test_rows_in_files_are_numbered_where_they_stand(spark, tmp_path):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, row int")
    docs.repartition(5).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    copied, placed = (block_names.drop_exact_duplicates(stored, in_files=x) for x in (False, True))
    assert placed.columns == docs.columns
    key = lambda df: sorted((str(r.doc_id), len(r.text or "")) for r in df.collect())
    assert key(placed) == key(copied)
