import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shiftwise.llm import components, exact_dedup, simhash


def _groups(docs):
    found = {}
    for r in docs.collect():
        found.setdefault(r.text or "", []).append(r.doc_id)
    return found


def test_equal_texts_share_a_group_even_when_hashes_collide(odd_docs):
    groups = _groups(odd_docs)
    for content_hash in (F.md5, lambda text: F.lit("same")):
        rows = exact_dedup.duplicate_groups(odd_docs, keep="largest", content_hash=content_hash).collect()
        assert len(rows) == odd_docs.count()
        for r in rows:
            text = next(t for t, ids in groups.items() if r.doc_id in ids)
            ids = [i for i in groups[text] if i is not None]
            assert (r.keep_id, r.group_size) == (max(ids, default=None), len(groups[text]))
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def repeated(spark):
    """Made up: ids that repeat with the same and with other texts, null ids and null texts, a column named like an inner one."""
    rows = [
        (7, "only here", 1), (7, "copied text", 2), (3, "copied text", 3), (3, "copied text", 3), (None, "copied text", 4),
        (None, "no id at all", 5), (None, "no id at all", 5), (9, None, 6), (2, "", 7), (5, "last of its kind", 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, row int")


@pytest.mark.parametrize("keep, copied, empty", [("smallest", (3, 3), (2, "", 7)), ("largest", (7, 2), (9, None, 6))])
def test_one_row_of_each_text_stays_whole(repeated, keep, copied, empty):
    kept = exact_dedup.drop_duplicates(repeated, keep=keep)
    assert kept.columns == repeated.columns
    want = [(7, "only here", 1), (copied[0], "copied text", copied[1]), (None, "no id at all", 5), empty, (5, "last of its kind", 8)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    assert exact_dedup.drop_duplicates(repeated.where("false")).count() == 0


def test_one_row_of_each_near_duplicate_group_stays_whole(repeated):
    kept = simhash.drop_near_duplicates(repeated)
    assert kept.columns == repeated.columns
    want = [(7, "only here", 1), (3, "copied text", 3), (None, "no id at all", 5), (2, "", 7), (5, "last of its kind", 8)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    assert simhash.drop_near_duplicates(repeated.where("false")).count() == 0


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints):
    """Smallest reachable id by comparing all pairs."""
    ids = sorted(prints)
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_near_duplicates_match_all_pairs(spark, odd_docs, documents):
    small = documents.where("n_chars < 400").select("doc_id", "text")
    docs = small.unionByName(odd_docs.where("doc_id is not null").select((-F.col("doc_id") - 1).alias("doc_id"), "text"))
    prints = {r.doc_id: _plain_fingerprint(r.text) for r in docs.collect()}
    least = _plain_components(prints)
    for r in simhash.near_duplicate_groups(docs).collect():
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], least[r.doc_id])


def test_links_of_dense_and_cut_up_buckets(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(0, 1 << 62, 200)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in list(values)[:40] for a, b in rng.integers(0, 62, (5, 2))}
    monkeypatch.setattr(simhash, "BLOCK", 20)  # the fixed top bits put all into few large buckets
    prints = spark.createDataFrame([(v & ((1 << 40) - 1),) for v in values], "fingerprint long")
    got = {r.node: r.component for r in components.connected(simhash.near_links(prints)).collect()}
    least = _plain_components({r.fingerprint: r.fingerprint for r in prints.collect()})
    assert all(got.get(v, v) == c for v, c in least.items())


def test_components_of_a_chain_and_nothing(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (None, 3), (60, 61), (61, 60)], "x long, y long")
    got = {r.node: r.component for r in components.connected(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 60: 60, 61: 60}
    assert components.connected(links.where("false")).count() == 0


def test_near_duplicates_of_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
