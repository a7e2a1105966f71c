import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwise.llm import class_lm, quality, queries, syncmers, toxicity


def test_class_model_beats_single_tokens_on_new_texts(documents):
    held_out = queries.fold(7) == 2
    rows = class_lm.score_texts(documents, class_lm.fit_class_model(documents.where(~held_out))).withColumn("new", held_out).collect()
    new = [r for r in rows if r.new]
    assert sum(r.score for r in new) > 0.97 * sum(r.base_score for r in new)
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in documents.collect()}
    counts = Counter(w for r in rows if not r.new for w in texts[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)


def test_class_model_of_odd_and_no_texts(odd_docs, no_docs):
    for train in (odd_docs, no_docs):
        rows = class_lm.score_texts(odd_docs, class_lm.fit_class_model(train)).collect()
        assert len(rows) == odd_docs.count()
        assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)


def test_rare_words_have_classes_of_their_own(spark):
    # Made up for the test: rare words that end alike, half of them used as nouns and half as verbs.
    usual = [f"the thing{i % 9}a{i % 9} will act{i % 7}b{i % 7}" for i in range(6000)]
    rare = [f"the n{i}zz will v{i}zz" for i in range(1000)]
    texts = spark.createDataFrame(list(enumerate(usual + rare * 3)), "doc_id long, text string")
    asked = [t for i in range(0, 1000, 50) for t in (f"the n{i}zz will v{i}zz", f"the v{i}zz will n{i}zz")]
    rows = class_lm.score_texts(spark.createDataFrame(list(enumerate(asked)), texts.schema), class_lm.fit_class_model(texts)).collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert np.mean([usual > swapped + 1 for usual, swapped in zip(scores[::2], scores[1::2], strict=True)]) > 0.9


def test_quality_and_toxicity_of_held_out_documents(documents, labels):
    held_out = queries.fold(5) == 0
    grades = quality.grade_documents(documents, queries.usefulness(labels.where(~held_out)))
    scores = toxicity.score_toxicity(documents, labels.where(~held_out))
    rows = grades.join(scores, "doc_id").join(labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.tail_probability >= 0.5) == (r.quality == 1) for r in rows]) > 0.95
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in rows]) > 0.9


def test_lexicon_holds_all_telling_terms(spark):
    # Made up for the test: 729 short words that only toxic documents use, each in 12 of them.
    words = ["".join(w) for w in product("bcdfghjkl", repeat=3)]
    rng = np.random.default_rng(0)
    toxic = [" ".join(part) for _ in range(12) for part in rng.permutation(words).reshape(-1, 27)]
    rows = [(t, 1) for t in toxic] + [("all is well", 0)] * len(toxic)
    terms, _ = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(terms) == set(words)


def test_odd_texts_are_graded_and_scored(odd_docs, no_docs, spark):
    ratings = spark.createDataFrame([(5, 0), (9, 1), (10, 2), (0, None), (99, 1)], "doc_id long, grade int")
    grades = {r.doc_id: r for r in quality.grade_documents(odd_docs, ratings).collect()}
    assert max(grades[0].expected_grade, grades[1].expected_grade) < 1e-9
    assert all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 for r in grades.values())
    with pytest.raises(ValueError, match="two grades"):
        quality.grade_documents(odd_docs, ratings.where("doc_id = 5"))
    toxic = ratings.select("doc_id", F.lit(0).alias("toxic"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd_docs, toxic).collect())
    assert toxicity.score_toxicity(no_docs, toxic.where("false")).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automata_match_plain_edit_distances():
    terms = ["clown", "rubbish", "worthless", "vile", "stem*"]  # made up for the test
    lexicon = toxicity.Lexicon(terms)
    rng = np.random.default_rng(0)
    words = {*terms[:4], "stemming", "stem", "ste", "", "clwn", "clowwn", "vil", "wortless", "wrthles", "wrthle"}
    for term in terms[:4]:
        for _ in range(150):
            letters = list(term)
            for _ in range(rng.integers(1, 4)):
                at = int(rng.integers(0, len(letters)))
                letters[at : at + int(rng.integers(0, 2))] = list("abcxo")[: int(rng.integers(0, 2))]
                letters = letters or ["a"]
            words.add("".join(letters))
    for word in words:
        exact = word in terms[:4] or word.startswith("stem")
        near = any(_edits(word, t) <= toxicity.edits_allowed(t) for t in terms[:4])
        assert lexicon.match(word) == (toxicity.EXACT if exact else toxicity.MISSPELT if near else 0), word


def test_quoted_terms_count_apart():
    lexicon = toxicity.Lexicon(["clown"])

    def count(text):
        return toxicity.evidence(text, lexicon, {}, frozenset())

    assert count("you clown, you clwn") == (1, 0, 1)
    assert count('they shouted "you clown" at night') == (0, 1, 0)


def test_edited_texts_stay_near(odd_docs, documents, no_docs):
    for docs in (documents, odd_docs.dropDuplicates(["doc_id"])):
        texts = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()), reverse=True)
        rows = {r.doc_id if r.doc_id is not None else -1: r for r in syncmers.compare_with_edits(docs).collect()}
        prints = {}
        for (key, text), (_, after) in zip(texts, [*texts[1:], texts[0]], strict=True):
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            assert rows[key].n_chars == len(text)
            assert rows[key].edited_fingerprint == syncmers.printed(syncmers.anchors(edited))
            assert prints.setdefault(text, rows[key].fingerprint) == rows[key].fingerprint
        assert len(rows) == len(texts)
    usual = [r for r in syncmers.compare_with_edits(documents).collect() if r.n_chars > 300]
    assert np.mean([r.near_edited > r.near_next + 0.2 for r in usual]) > 0.98
    assert syncmers.compare_with_edits(no_docs).count() == 0


@pytest.mark.parametrize("text, quoted", [
    # Made up for the test; the term judged is always "clown".
    ('"hi" you clown "bye"', False), ('he is a "clown" indeed', True), ('"you clown', False), ('so "this is a very long quotation in which '
     'somebody far from either mark is a clown and then it goes on and on and on until here"', True), ("“a” clown “b”", False), ("«a clown»", True),
])
def test_quotation_marks_count_in_pairs(text, quoted):
    tokens = text.split()
    at = next(i for i, t in enumerate(tokens) if "clown" in t)
    assert (at in toxicity.enclosed(tokens)) == quoted


def test_rows_are_graded_by_their_own_text(spark):
    # Made up: sound and poor texts under the same ids, and an unrated table column.
    rows = [(i % 50, "all is well and good today" if i % 2 else "zzz 999 !!! ### zzz", i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    ratings = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, grade int")
    kept = quality.keep_graded(docs, ratings)
    assert kept.columns == docs.columns
    assert sorted(r.grade for r in kept.collect()) == list(range(1, 400, 2))
    assert quality.keep_graded(docs.where("false"), ratings).count() == 0
    assert quality.grade_documents(docs.where("false"), ratings).count() == 0
