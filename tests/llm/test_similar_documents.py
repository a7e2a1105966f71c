import random

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import shingle_join


def _plain_groups(rows, width=4, percent=85):
    """Smallest reachable id and set size by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {k: k for k in sets}

    def top(k):
        while least[k] != k:
            k = least[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                least[high] = low
    return {k: (len(sets[k]), top(k)) for k in keys}


@pytest.fixture(scope="module")
def edited_texts():
    """Made up: groups of texts with a few words changed, around the limit of similarity."""
    rng, rows = random.Random(1), [(0, None), (1, ""), (2, " \n")]
    for _ in range(40):
        text = [f"{rng.choice('abcdefgh')}{rng.randint(0, 60)}" for _ in range(rng.choice([3, 4, 6, 10, 20, 30, 60, 120, 400]))]
        for _ in range(10):
            words = list(text)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
            rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("spares", [None, False, True])
def test_groups_match_all_pairs(spark, edited_texts, monkeypatch, spares):
    if spares is not None:  # each way to index segments for all sizes
        monkeypatch.setattr(shingle_join.Segments, "allocate", lambda self, sets: self.spares.update(range(len(self.uppers) * spares)))
    docs = spark.createDataFrame(edited_texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == _plain_groups(edited_texts)


def test_pairs_with_much_in_common_are_listed_once(spark, monkeypatch):
    rng = random.Random(5)
    # Made up: one long text with words changed in many places, so that the versions are a little too different.
    text = [f"w{rng.randint(0, 10**6)}" for _ in range(2000)]
    rows = [(i, " ".join(f"v{i}x{at}" if rng.random() < 0.025 else w for at, w in enumerate(text))) for i in range(12)]
    listed, pairs_of = [], shingle_join._still_apart

    def counted(*args):
        pairs = pairs_of(*args)
        listed.append((pairs.count(), pairs.distinct().count()))
        return pairs

    monkeypatch.setattr(shingle_join, "_still_apart", counted)
    monkeypatch.setattr(shingle_join, "_may_link", lambda percent: F.lit(True))  # as if no sketch told them apart
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _plain_groups(rows)
    [(rows_listed, pairs)] = listed
    assert 0 < pairs <= rows_listed <= 2 * pairs


def test_odd_documents(odd_docs, no_docs):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in shingle_join.similar_groups(odd_docs).collect())
    want = _plain_groups([(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()])
    assert got == sorted([(False, k, want[k][1]) for k in [*want, 4]] + [(True, 0, None)])
    assert shingle_join.similar_groups(no_docs).count() == 0


def test_large_vocabularies_allow_a_difference_in_larger_segments():
    few, many = shingle_join.Segments(85), shingle_join.Segments(85)
    band = few.band(300)
    few.allocate({band: 1000})
    many.allocate({band: 100_000_000})
    assert band not in few.spares and band in many.spares
