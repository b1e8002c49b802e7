"""Near-duplicate groups against comparing all pairs of made-up texts."""

import random
import re

import numpy as np

from propflow.llm import near_duplicates as near


def made_up_texts():
    """Chains of edited copies: ends of a chain may differ more than neighbours."""
    pick = random.Random(12)
    docs = []
    for _ in range(12):
        words = [f"w{pick.randint(0, 5000)}" for _ in range(pick.choice([3, 6, 60, 150]))]
        for _ in range(pick.randint(1, 14)):
            docs.append(" ".join(words).upper() if pick.random() < .2 else "\n".join(words))
            words = list(words)
            words[pick.randrange(len(words))] = f"x{pick.randint(0, 5000)}"
    pick.shuffle(docs)
    return list(enumerate(docs, 10)) + [(1, None), (2, ""), (3, " "), (4, "a b"), (5, "A  b"), (6, "b a")]


def plain_groups(docs, size):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_all_pairs(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, row int")
    rows, groups = near.near_duplicate_groups(frame, words_each=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in groups.collect()} == plain_groups(docs, 4)


def test_repeated_rows_keep_one(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, text, 3), (4, None, 4), (4, None, 5)], "doc_id long, text string, node int")
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(str(r.doc_id) for r in left.collect()) == ["1", "4", "4"]


def test_pruning_keeps_similar_pairs():
    stream = np.random.default_rng(1)
    bounds = near.least_matches(0.8)
    for similarity, low, high in ((0.8, 0.99, 1), (0.5, 0, 0.02)):
        left = stream.integers(0, 60_000, (5000, near.BANDS * near.ROWS)).astype(np.uint16)
        right = np.where(stream.random(left.shape) < similarity, left, left + 1)
        assert low <= len(near.surviving(left, right, bounds)[0]) / 5000 <= high
