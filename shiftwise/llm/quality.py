"""Quality grades by ordinal regression on hashed text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, labelled_sample

#: Labelled documents to learn from, at most, and hashed features.
SAMPLE, FEATURES = 4_000, 1 << 15
#: Passes over the sample, and the pull of the weights towards zero.
PASSES, PULL = 150, 1e-6
#: Distinct words that a worker remembers; it starts anew beyond that.
REMEMBERED = 1_000_000
#: Feature of a word that repeats the one before it.
AGAIN = 0
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def features_of(word: str) -> tuple[int, int]:
    """Hashed features of a word: itself in lower case, and its shape of letters, digits and signs."""
    if word.isalpha():
        shape = "A" if word.isupper() and len(word) > 1 else "a"
    else:
        shape = DIGITS.sub("9", LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word))
    return tuple(1 + zlib.crc32(t.encode("utf-8", "replace")) % (FEATURES - 1) for t in (f"w{word.lower()}", f"s{shape}"))


def hashed(text: str) -> tuple[list[int], list[float]]:
    """Features of a text and how often they occur for each of its words."""
    words = text.split()
    counts = Counter()
    for word, n in Counter(words).items():
        for feature in features_of(word):
            counts[feature] += n
    if again := sum(map(str.__eq__, words, words[1:])):
        counts[AGAIN] += again
    return list(counts), [n / len(words) for n in counts.values()]


def fit_grades(rows: np.ndarray, features: np.ndarray, shares: np.ndarray, grades: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights, shared by all grades, and the ordered thresholds between the grades.

    The chance of a grade of at most k is the logistic function of threshold k less the text's
    score. Minimises the mean log loss by Adam; thresholds are a first one and positive steps.
    """
    n = len(grades)
    above = np.clip(np.array([(grades > k).mean() for k in range(count - 1)]), 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log((1 - above) / above) + 1e-3 * np.arange(count - 1))
    state = np.concatenate([np.zeros(FEATURES), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    mean, square = np.zeros_like(state), np.zeros_like(state)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([state[FEATURES : FEATURES + 1], np.exp(state[FEATURES + 1 :])]))

    for t in range(1, PASSES + 1):
        theta = thresholds()
        score = np.bincount(rows, state[features] * shares, minlength=n)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - theta, -30, 30)))
        edge = np.column_stack([np.zeros(n), below, np.ones(n)])
        flat = edge * (1 - edge)
        at = np.arange(n)
        chance = np.maximum(edge[at, grades + 1] - edge[at, grades], 1e-12)
        by_score = (flat[at, grades + 1] - flat[at, grades]) / chance / n
        slope = np.zeros_like(state)
        slope[:FEATURES] = np.bincount(features, by_score[rows] * shares, minlength=FEATURES) + PULL * state[:FEATURES]
        by_cut = np.array([(flat[grades == k + 1, k + 1] / chance[grades == k + 1]).sum() - (flat[grades == k, k + 1] / chance[grades == k]).sum() for k in range(count - 1)]) / n
        slope[FEATURES] = by_cut.sum()
        slope[FEATURES + 1 :] = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(state[FEATURES + 1 :])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        state -= 0.3 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return state[:FEATURES], thresholds()


def learn_grades(
    docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str, grade_col: str, sample: int
) -> Callable[[Sequence[str]], np.ndarray]:
    """Learn from rated documents; return a function that gives texts their chances of at least grade 1, 2 and so on."""
    rated = ratings.where(F.col(grade_col) >= 0).select(id_col, F.col(grade_col).cast("int").alias("grade"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.list_(pa.int32()), pa.list_(pa.float32())))]
            yield pa.RecordBatch.from_arrays([batch["grade"], *columns], ["grade", "features", "shares"])

    known = labelled_sample(docs, rated, id_col, text_col, sample).where("text <> ''").select("text", "grade")
    learned = known.mapInArrow(extract, "grade int, features array<int>, shares array<float>").toArrow()
    grades = learned["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        if docs.isEmpty():
            return lambda texts: np.empty((0, 1))
        raise ValueError("ratings need documents of at least two grades")
    lists = learned["features"].combine_chunks()
    rows = np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy())
    shares = learned["shares"].combine_chunks().flatten().to_numpy().astype(float)
    weights, thresholds = fit_grades(rows, lists.flatten().to_numpy(), shares, grades, int(grades.max()) + 1)
    known_words: dict[str, float] = {}

    def score(text: str) -> float:
        words = text.split()
        found = list(map(known_words.get, words))
        if None in found:
            if len(known_words) > REMEMBERED:
                known_words.clear()
            for i, word in enumerate(words):
                if found[i] is None:
                    a, b = features_of(word)
                    found[i] = known_words[word] = float(weights[a] + weights[b])
        again = sum(map(str.__eq__, words, words[1:]))
        return (sum(found) + again * float(weights[AGAIN])) / len(words) if words else -np.inf

    def tails(texts: Sequence[str]) -> np.ndarray:
        scores = np.array([score(t) for t in texts], float)
        return 1 / (1 + np.exp(np.minimum(thresholds - scores[:, None], 700)))

    return tails


def grade_documents(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    least: int = 1,
    sample: int = SAMPLE,
) -> DataFrame:
    """Return id, ``expected_grade`` and ``tail_probability``, the chance of at least grade ``least``.

    ``ratings`` has ``id_col`` and whole grades from 0 in ``grade_col``; about ``sample`` rated documents are
    used at most. Whole texts count. Null and empty texts have grade 0. Null grades are left out; repeated
    rows are graded alike. No documents give an empty result. Otherwise nothing can be learned without two
    different grades, and that is an error.
    """
    tails = learn_grades(docs, ratings, id_col, text_col, grade_col, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tails(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(found.sum(axis=1)), pa.array(found[:, least - 1])], ["id", "expected_grade", "tail_probability"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, expected_grade double, tail_probability double").withColumnRenamed("id", id_col)


def keep_graded(
    docs: DataFrame,
    ratings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    least: int = 1,
    at_least: float = 0.5,
    sample: int = SAMPLE,
) -> DataFrame:
    """Keep the rows whose text has grade ``least`` or a better one with a chance of ``at_least``, with all columns.

    Every row is judged by its own text, whatever its id. See ``grade_documents`` for odd input.
    """
    tails = learn_grades(docs, ratings, id_col, text_col, grade_col, sample)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(tails(texts.tolist())[:, least - 1])

    return docs.where(chance(filled(text_col)) >= at_least)
