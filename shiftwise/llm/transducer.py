"""Minimal acyclic transducers that map sorted terms to their place in the order."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

#: Ends every term inside a transducer; terms themselves never hold this byte.
END = b"\0"


class Transducer(NamedTuple):
    """States and arcs of a transducer as flat buffers, small enough to travel with a task.

    The arcs of state ``s`` are ``first[s]`` to ``first[s + 1]``, in byte order. ``skipped`` counts
    the terms below a state's earlier arcs, so the sums along a term's path give its ordinal.
    The last state is the start.
    """

    labels: bytes
    first: bytes
    targets: bytes
    skipped: bytes

    def ordinals(self, terms: Iterable[bytes]) -> Iterator[int]:
        """Place of each term in the order, or -1 for one that is not in the vocabulary."""
        first, targets, skipped = (memoryview(b).cast("q") for b in self[1:])
        start, find = len(first) - 2, self.labels.find
        for term in terms:
            state, place = start, 0
            for byte in term + END:
                arc = find(byte, first[state], first[state + 1])
                if arc < 0:
                    place = -1
                    break
                place += skipped[arc]
                state = targets[arc]
            yield place

    def terms(self) -> Iterator[bytes]:
        """All terms in order."""
        first, targets = (memoryview(b).cast("q") for b in self[1:3])
        waiting = [(len(first) - 2, b"")]
        while waiting:
            state, term = waiting.pop()
            if term.endswith(END):
                yield term[:-1]
            for arc in reversed(range(first[state], first[state + 1])):
                waiting.append((targets[arc], term + self.labels[arc : arc + 1]))


def build(terms: Iterable[bytes]) -> Transducer:
    """Transducer of terms that arrive in ascending order, each once.

    States are shared as soon as a term leaves them, so memory holds the minimal automaton and
    the path of the latest term only.
    """
    known: dict[tuple[tuple[int, int], ...], int] = {}
    path: list[list[tuple[int, int]]] = [[]]
    latest = b""

    def leave(depth: int) -> None:
        while len(path) > depth + 1:
            state = known.setdefault(tuple(path.pop()), len(known))
            path[-1].append((latest[len(path) - 1], state))

    for term in terms:
        ended = term + END
        leave(len(commonprefix((latest, ended))))
        path.extend([] for _ in range(len(ended) + 1 - len(path)))
        latest = ended
    leave(0)
    states = [*known, tuple(path[0])]
    below: list[int] = []
    skipped: list[int] = []
    for arcs in states:
        *before, total = accumulate((below[target] for _, target in arcs), initial=0)
        skipped.extend(before)
        below.append(total if arcs else 1)
    arcs = [arc for state in states for arc in state]
    return Transducer(
        bytes(label for label, _ in arcs),
        np.cumsum([0, *map(len, states)], dtype=np.int64).tobytes(),
        np.array([target for _, target in arcs], np.int64).tobytes(),
        np.array(skipped, np.int64).tobytes(),
    )


class Vocabulary:
    """Transducers of consecutive ranges of one sorted vocabulary, as (first term, first ordinal, transducer)."""

    def __init__(self, ranges: Iterable[tuple[bytes, int, Transducer]]):
        self.firsts, self.offsets, self.parts = zip(*sorted(ranges), strict=True)

    def find(self, terms: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
        """Run terms through the transducers; (term, ordinal) of those in the vocabulary."""
        routed: dict[int, list[bytes]] = {}
        for term in terms:
            routed.setdefault(bisect_right(self.firsts, term) - 1, []).append(term)
        for part, found in routed.items():
            if part >= 0:
                for term, place in zip(found, self.parts[part].ordinals(found), strict=True):
                    if place >= 0:
                        yield term, self.offsets[part] + place

    def count(self, terms: dict[bytes, int]) -> Iterator[tuple[int, int]]:
        """(ordinal, count) of those counted terms that are in the vocabulary."""
        return ((place, terms[term]) for term, place in self.find(terms))
