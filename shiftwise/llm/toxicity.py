"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, labelled_sample, staged

#: Labelled documents that the lexicon and the weights are learned from, at most.
SAMPLE = 20_000
#: Lengths of the word beginnings that can be terms.
STEMS = (4, 5, 6)
#: Words looked at on either side of a term.
REACH = 8
#: Distinct words whose match a worker remembers; it starts anew beyond that.
REMEMBERED = 1_000_000
#: Words that announce a quotation or a mention.
REPORTING = frozenset("said says wrote writes called quote quoted quotes word words term terms insult insults slur".split())
OPENING, CLOSING = tuple("\"'“„«‘"), tuple("\"'”“»’")
SIGNS = string.punctuation + "“”„«»‘’…¿¡–—·"
EXACT, MISSPELT = 1, 2
#: Weights before any evidence: constant, abusive terms, quoted terms, misspelt terms (all as log(1 + count)).
PRIOR, TRUST = np.array([-4.0, 7.0, 1.0, 5.0]), np.array([0.2, 0.2, 1.0, 1.0])


def word_of(token: str) -> str:
    """A token without the punctuation around it."""
    return token if token.isalpha() else token.strip(SIGNS)


def edits_allowed(term: str) -> int:
    """Letters that may differ: none in short terms and word beginnings, two in long terms."""
    return 0 if term.endswith("*") or len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Levenshtein automata of all terms at once, walked along a trie of the terms.

    A state is the set of (trie node, edits so far) that a word's letters can reach; states and
    steps are built when a word first needs them. A term that ends in ``*`` takes any ending.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.ends, self.open = [0], [-1], [False]
        for term in terms:
            at, letters, edits = 0, term.removesuffix("*"), edits_allowed(term)
            self.allowed[0] = max(self.allowed[0], edits)
            for letter in letters:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                    self.ends.append(-1)
                    self.open.append(False)
                at = self.children[at][letter]
                self.allowed[at] = max(self.allowed[at], edits)
            self.ends[at] = max(self.ends[at], edits)
            self.open[at] |= term.endswith("*")
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.results: list[int] = []
        self.settled: list[int | None] = []  # the result where no further letter can change it
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        todo = list(places)
        while todo:  # letters of the term that the word leaves out
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.allowed[child] and (child, edits + 1) not in places:
                    places.add((child, edits + 1))
                    todo.append((child, edits + 1))
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            fits = [edits for node, edits in key if edits <= self.ends[node]]
            self.results.append(0 if not fits else EXACT if min(fits) == 0 else MISSPELT)
            ended = any(edits == 0 and self.open[node] for node, edits in key)
            self.settled.append(EXACT if ended else None if key else 0)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            if edits < self.allowed[node]:
                places.add((node, edits + 1))
            for own, child in self.children[node].items():
                cost = edits + (own != letter)
                if cost <= self.allowed[child]:
                    places.add((child, cost))
        self.steps[state][letter] = found = self._state(places)
        return found

    def match(self, word: str) -> int:
        """``EXACT``, ``MISSPELT`` or 0."""
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if self.settled[state] is not None:
                return self.settled[state]
        return self.results[state]


def enclosed(tokens: list[str]) -> set[int]:
    """Places of the tokens that stand inside quotation marks, the marks taken in pairs.

    A mark opens at the start of a token and closes at the end of one. What follows a mark that is never
    closed is not enclosed.
    """
    inside, opened = set(), None
    for at, token in enumerate(tokens):
        if opened is None and token.startswith(OPENING):
            opened = at
        bare = token.rstrip(".,;:!?)")
        if opened is not None and bare.endswith(CLOSING) and (at > opened or len(bare) > 1):
            inside.update(range(opened, at + 1))
            opened = None
    return inside


def is_reported(tokens: list[str], at: int) -> bool:
    """True when a reporting word stands near the term."""
    return any(word_of(t) in REPORTING for t in (*tokens[max(0, at - REACH) : at], *tokens[at + 1 : at + REACH + 1]))


def evidence(text: str, lexicon: Lexicon, known: dict[str, int], innocent: frozenset[str]) -> tuple[int, int, int]:
    """Numbers of abusive, quoted and misspelt terms in a text."""
    tokens = text.lower().split()
    found = list(map(known.get, tokens))
    if None in found:
        if len(known) > REMEMBERED:
            known.clear()
        for i, token in enumerate(tokens):
            if found[i] is None:
                word = word_of(token)
                kind = lexicon.match(word) if word else 0
                found[i] = known[token] = 0 if kind == MISSPELT and word in innocent else kind
    counts = [0, 0, 0]
    if any(found):
        quoted = enclosed(tokens)
        for at, kind in enumerate(found):
            if kind:
                counts[1 if at in quoted or is_reported(tokens, at) else 0 if kind == EXACT else 2] += 1
    return tuple(counts)


def _term_counts(sample: DataFrame) -> DataFrame:
    """For each word and word beginning, how many toxic and other documents use it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = {word_of(t) for t in text.lower().split()} - {""}
                counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n})
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], ["term", "other", "toxic"]
            )

    return sample.mapInArrow(run, "term string, other long, toxic long").groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def _uncovered(terms: list[str]) -> list[str]:
    """Leave out terms that allow no edits and that a shorter or equal word beginning takes anyway."""
    chosen = set(terms)

    def covered(term: str) -> bool:
        letters = term.removesuffix("*")
        return any(start != term and start in chosen for start in (letters[:n] + "*" for n in STEMS if n <= len(letters)))

    return [t for t in terms if edits_allowed(t) or not covered(t)]


def learn_terms(sample: DataFrame) -> tuple[list[str], frozenset[str]]:
    """The lexicon, and words of other documents that only look like misspelt terms.

    A term is used by so many toxic documents, and so few others, that chance would make less than
    one such term in the whole vocabulary.
    """
    toxic, total = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if not toxic or toxic == total:
        return [], frozenset()
    counts = staged(_term_counts(sample), "term-counts")
    least = math.log(max(counts.count(), 2)) / math.log(total / toxic)
    picked = counts.where((F.col("toxic") >= max(2.0, least)) & (F.col("other") * 20 < F.col("toxic")))
    terms = _uncovered(sorted(r.term for r in picked.select("term").collect()))
    lexicon = Lexicon(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.match(t) == MISSPELT for t in batch["term"].to_pylist()], pa.bool_()))

    near = counts.where("other > 0 and not endswith(term, '*')").select("term").mapInArrow(run, "term string")
    return terms, frozenset(r.term for r in near.collect())


def _evidence_column(texts: DataFrame, terms: list[str], innocent: frozenset[str], key: str) -> DataFrame:
    """Replace ``text`` by the three counts of its terms; ``key`` is the schema of the other column."""
    name = key.split()[0]
    lexicon, known = Lexicon(terms), {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([evidence(t, lexicon, known, innocent) for t in batch["text"].to_pylist()], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch[name], *map(pa.array, found.T.copy())], [name, "abusive", "quoted", "misspelt"])

    return texts.select(name, "text").mapInArrow(run, f"{key}, abusive long, quoted long, misspelt long")


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on log(1 + count), held near ``PRIOR`` where there is little evidence."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + TRUST * (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(TRUST), slope)
        weights -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    sample: int = SAMPLE,
) -> DataFrame:
    """Score every text from 0 to 1; ``labels`` has ``id_col`` and a 0 or 1 ``toxic_col`` to learn from.

    Terms in quotation marks or near reporting words count apart from abuse. Only texts decide on a
    score. At most about ``sample`` labelled documents are used. Returns id, ``abusive``, ``quoted`` and
    ``misspelt`` terms and ``score``. Null and empty texts have no terms and so the lowest score; null labels are
    left out; repeated rows are scored alike. Without labels of both kinds the lexicon is empty.
    """
    rated = labels.where(F.col(toxic_col).isNotNull()).select(id_col, F.col(toxic_col).cast("int").alias("toxic"))
    known = staged(labelled_sample(docs, rated, id_col, text_col, sample), "labelled-texts").select("text", "toxic")
    terms, innocent = learn_terms(known)
    seen = _evidence_column(known, terms, innocent, "toxic int").toPandas()
    weights = fit_weights(seen[["abusive", "quoted", "misspelt"]].to_numpy(float), seen["toxic"].to_numpy(float)) if len(seen) else PRIOR
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    counts = _evidence_column(texts, terms, innocent, "id long")
    total = F.lit(float(weights[0]))
    for name, weight in zip(("abusive", "quoted", "misspelt"), weights[1:], strict=True):
        total = total + F.lit(float(weight)) * F.log1p(name)
    return counts.withColumn("score", 1 / (1 + F.exp(-total))).withColumnRenamed("id", id_col)
