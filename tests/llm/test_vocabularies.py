import os
import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from shiftwise.llm import queries, source_divergence, spelling, transducer


def _letters(rng, most):
    return "".join(rng.choice("abcdé") for _ in range(rng.randint(1, most)))


def test_transducer_numbers_sorted_terms():
    rng = random.Random(3)
    terms = sorted({_letters(rng, 7).encode() for _ in range(2000)})
    made = transducer.build(terms)
    assert list(made.terms()) == terms
    assert list(made.ordinals(terms)) == list(range(len(terms)))
    assert set(made.ordinals([b"", b"zz", terms[-1] + b"x"])) == {-1}
    endings = defaultdict(set)
    for term in terms:
        for at in range(len(term) + 2):
            endings[(term + transducer.END)[:at]].add((term + transducer.END)[at:])
    assert len(made.first) // 8 - 1 == len({frozenset(e) for e in endings.values()})  # one state for equal endings
    parts = [(part[0], at, transducer.build(part)) for at in range(0, len(terms), 300) for part in [terms[at : at + 300]]]
    vocabulary = transducer.Vocabulary(parts)
    assert dict(vocabulary.count({t: i + 1 for i, t in enumerate([*terms, b"zz", b"A"])})) == {i: i + 1 for i in range(len(terms))}


def _plain_audit(folder):
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        return sorted(con.execute(queries.SOURCE_DIFFERENCES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_differences_match_sql(spark, folder, monkeypatch):
    monkeypatch.setattr(source_divergence, "RANGE", 500)  # several ranges and loads of transducers
    monkeypatch.setattr(source_divergence, "HELD", 60_000)
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert sorted(map(tuple, queries.source_differences(spark, path).collect())) == _plain_audit(path)


def test_a_task_gives_each_term_once(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 600, "text": [b"one Two two", b"two"] * 300})
    counted = [row for b in source_divergence._document_counts(iter([batch, batch])) for row in b.to_pylist()]
    assert sorted((r["term"], r["n"]) for r in counted) == [(b"one", 600), (b"two", 1200)]
    monkeypatch.setattr(source_divergence, "KEPT", 1)  # parts add up to the same
    parts = Counter()
    for b in source_divergence._document_counts(iter([batch, batch])):
        parts.update({r["term"]: r["n"] for r in b.to_pylist()})
    assert parts == {b"one": 600, b"two": 1200}


def test_sources_without_terms_and_no_documents(spark):
    # Made up: a language with too few texts for any term, null columns, a table column with an inner name.
    docs = spark.createDataFrame(
        [("a b", None, "x", 1), ("a", None, None, 2), (None, None, "y", 3), ("", "en", "x", 4)], "text string, lang string, source string, ordinal long")
    found = source_divergence.audit_sources(docs)
    rows = sorted(map(tuple, found.collect()))
    assert [(r[:5]) for r in rows] == [("", a, "pair", b, 0) for a in ("", "x", "y") for b in ("", "x", "y") if a != b]
    assert [r[5] for r in rows] == [1, 2] * 3
    assert source_divergence.audit_sources(docs.where("false")).count() == 0


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = len(os.path.commonprefix([a, b]))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def _plain_variants(counts, shortest):
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= 2}
    near = defaultdict(list)
    for a in words:
        near[a] = [b for b in words if _one_edit(a, b)]
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best is not None and words[best] >= 10 * words[word] else None
    for word, n in words.items():
        root = word
        while form[root] is not None:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), words.get(form[word])


@pytest.mark.parametrize("shortest", [2, 5, 7])
def test_variants_match_all_pairs(spark, shortest):
    rng = random.Random(shortest)
    # Made up: words that differ in few letters, anagrams among them, with very uneven counts.
    counts = {"".join(rng.choice("aabcé") for _ in range(rng.randint(shortest - 1, shortest + 2))): int(2 ** rng.uniform(0, 16)) for _ in range(600)}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), min_length=shortest)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_plain_variants(counts, shortest), key=str)


def test_words_of_odd_texts(odd_docs, no_docs):
    got = {r.word: r.n for r in spelling.count_words(odd_docs).collect()}
    want = Counter()
    for row in odd_docs.collect():
        text = "".join(c.lower() if c.isascii() else c for c in row.text or "")
        want.update("".join(c if ("a" <= c <= "z") or "À" <= c <= "ÿ" else " " for c in text).split())
    assert got == dict(want)
    assert spelling.group_variants(spelling.count_words(no_docs)).count() == 0
