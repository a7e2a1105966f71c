"""Groups of spelling variants: words one edit apart, each led back to its most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, slices, staged

#: Runs of Latin letters in UTF-8: A to Z and the accented letters U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
#: One edit changes the letters' multiset in at most this many places.
CHANGES = 2


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, with only A to Z lower-cased. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: Counter = Counter()
            for text in batch["text"].to_pylist():
                total.update(map(re.Match.group, LETTERS.finditer(text.lower())))
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    texts = docs.select(filled(text_col).cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.select(F.col("word").cast("string").alias("word"), "n")


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def signatures(words: list[str], parts: int) -> np.ndarray:
    """Signatures of the words' letter multisets, one row per word.

    The k-th occurrence of a letter is one dimension of a binary vector. All dimensions are dealt
    into ``parts`` parts, and every choice of parts without ``CHANGES`` of them gives a signature of
    what the vector holds there. Two vectors that differ in at most ``CHANGES`` places differ in as
    many parts at most, so they agree in a signature.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), lengths)
    grouped = np.sort(owner << np.uint64(21) | letters)  # a word's equal letters lie side by side
    fresh = np.flatnonzero(np.concatenate([[True], grouped[1:] != grouped[:-1]]))
    repeat = np.arange(len(grouped)) - np.repeat(fresh, np.diff([*fresh, len(grouped)]))
    dimension = _mixed((grouped & np.uint64(0x1FFFFF)) + (repeat.astype(np.uint64) + np.uint64(1) << np.uint64(21)))
    ends = np.cumsum(lengths)
    held = []
    for part in range(parts):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(np.where(dimension % np.uint64(parts) == part, dimension, np.uint64(0)))])
        held.append(sums[ends] - sums[ends - lengths])
    whole = np.sum(held, axis=0, dtype=np.uint64)
    left_out = [sum(held[p] for p in chosen) for chosen in combinations(range(parts), CHANGES)]
    return np.stack([_mixed(whole - out + np.uint64(i)) for i, out in enumerate(left_out)], axis=1).view(np.int64)


def near_words(words: DataFrame, min_length: int, parts: int = 5) -> DataFrame:
    """Every two different words that are one inserted, deleted or replaced letter apart, as ``a`` < ``b``.

    ``words`` are at least ``min_length`` letters long. An edit also spares the beginning or the end
    of a word, so each signature counts together with either. This brings candidates together, and the
    edit distance verifies each. More ``parts`` make signatures more selective and more numerous.
    The join is a sorted one, since the signatures are many times larger than the table of words.
    """
    kept = min_length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            found = signatures(batch["word"].to_pylist(), parts)
            owners = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), batch["word"].take(owners)], ["signature", "word"])

    spared = F.explode(F.array(F.xxhash64("signature", F.left("word", F.lit(kept))), F.xxhash64(F.right("word", F.lit(kept)), "signature")))
    signed = words.select("word").mapInArrow(run, "signature long, word string").select(spared.alias("signature"), "word")
    a, b = (signed.select("signature", F.col("word").alias(name)) for name in ("a", "b"))
    near = a.join(b.hint("merge"), "signature").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return near.select("a", "b").distinct()


def follow(steps: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` of ``steps`` by going on from ``form`` to ``form``.

    Every round doubles the steps taken at once. The steps must not lead in a circle.
    """
    roots = staged(steps.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(further, "root", "left"), "word-roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(counts: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual form of every word that is at least ``min_length`` letters long and occurs ``min_count`` times.

    ``counts`` has ``word`` and ``n``, one row per word. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    A word's form is its most frequent near word (of equals the first in code-point order), if that is at
    least ``times`` as frequent as the word, else null. The root is the last form that can be reached, the
    word itself without any. No words give an empty result.
    """
    words = staged(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "words")
    pairs = staged(near_words(words, min_length), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (
        both.join(words.withColumnRenamed("word", "b"), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    )
    usual = -F.col("best.less") >= times * F.col("n")
    found = staged(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")),
        "word-forms",
    )
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
