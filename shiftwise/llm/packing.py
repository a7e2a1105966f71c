"""Packing of tokenised documents into fixed windows by non-negative least squares."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.byte_bpe import encode, share_encoding
from shiftwise.llm.tables import filled, staged

#: Sweeps of the least-squares solver, and partners tried for each length in combinations of three.
SWEEPS, PARTNERS = 40, 12
#: Bits that number the pieces of one length.
WIDTH = 40


def combinations_filling(histogram: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Combinations of one to three lengths that fill a window exactly.

    The third length comes from the ``PARTNERS`` most frequent ones, which keeps their number a
    small multiple of the window.
    """
    there = np.flatnonzero(histogram)
    common = there[np.argsort(-histogram[there], kind="stable")[:PARTNERS]]
    found = {(window,)} if histogram[window] else set()
    for a in there.tolist():
        for rest in [0, *common.tolist()]:
            b = window - a - rest
            if b > 0 and histogram[b]:
                found.add(tuple(sorted((x for x in (a, b, rest) if x), reverse=True)))
    return sorted(found)


def repeat_counts(histogram: np.ndarray, choices: list[tuple[int, ...]]) -> np.ndarray:
    """How often to repeat each combination: minimises the squared error of the lengths they use.

    Coordinate descent with counts kept at zero or above.
    """
    error = histogram.astype(float)
    parts = [Counter(c) for c in choices]
    norms = [sum(n * n for n in p.values()) for p in parts]
    repeats = [0.0] * len(choices)
    for _ in range(SWEEPS):
        moved = 0.0
        for j, part in enumerate(parts):
            step = max(-repeats[j], sum(n * error[x] for x, n in part.items()) / norms[j])
            if step:
                repeats[j] += step
                moved = max(moved, abs(step))
                for x, n in part.items():
                    error[x] -= n * step
        if moved < 0.5:
            break
    return np.floor(np.array(repeats) + 1e-9)


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[int, Counter]]:
    """Contents of all windows as (number of windows, lengths in each); uses every piece once.

    ``histogram[n]`` is the number of pieces of length ``n``. Rounded repeat counts come first; what
    they leave is packed greedily, the longest piece first and then the longest that still fits.
    The plan's size depends on the window, not on the number of pieces.
    """
    left = [int(n) for n in histogram]
    plan = []
    choices = combinations_filling(histogram, window)
    repeats = repeat_counts(histogram, choices)
    for j in np.argsort(-repeats, kind="stable").tolist():
        part = Counter(choices[j])
        times = min([int(repeats[j]), *(left[x] // n for x, n in part.items())])
        if times > 0:
            plan.append((times, part))
            for x, n in part.items():
                left[x] -= times * n
    for longest in range(window, 0, -1):
        while left[longest]:
            part, room = Counter({longest: 1}), window - longest
            for x in range(min(room, longest), 0, -1):
                if x <= room and (n := min(left[x] - part[x], room // x)) > 0:
                    part[x] += n
                    room -= n * x
            times = min(left[x] // n for x, n in part.items())
            plan.append((times, part))
            for x, n in part.items():
                left[x] -= times * n
    return plan


def _places(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Rows (first piece, sequence, offset, pieces a sequence), sorted by the first.

    Pieces of a length are numbered from ``length << WIDTH`` on.
    """
    used, sequence, rows = Counter(), 0, []
    for times, part in plan:
        offset = 0
        for length, n in sorted(part.items(), reverse=True):
            rows.append(((length << WIDTH) + used[length], sequence, offset, n))
            used[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str, text_col: str, window: int, end_id: int) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut it into pieces of at most ``window`` ids.

    ``part`` and ``number`` count the pieces of a length within a task; ``ids_crc32`` is the checksum of
    the little-endian unsigned 32-bit ids.
    """
    shared = share_encoding(docs.sparkSession, ranks_file)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = memoryview(encode(text, shared.value) + end)
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    n = len(piece) // 4
                    rows.append((key, at // 4, n, zlib.crc32(piece), len(ids) // 4, part, numbers[n]))
                    numbers[n] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "number"]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    Returns a row for each piece of a document: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. A document is its ids and ``end_id``, so null and empty texts have one
    token; repeated rows are packed as often as they occur. The driver sees the histogram of piece
    lengths, at most ``window`` numbers, and returns the contents of the windows; tasks look up the
    place of each piece by its length and its number among pieces of that length.
    """
    pieces = staged(token_pieces(docs, ranks_file, id_col, text_col, window, end_id), "token-pieces")
    counts = staged(pieces.groupBy("part", "length").count(), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    places = _places(plan_windows(histogram, window))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = staged(
        counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "piece-firsts"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["nth"].to_numpy()
            key = (length << WIDTH) + number
            first, sequence, offset, each = places[np.searchsorted(places[:, 0], key, "right") - 1].T
            nth = key - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                [*names, "sequence_id", "offset"],
            )

    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = pieces.join(firsts, ["part", "length"]).select(*names, (F.col("first") + F.col("number")).alias("nth"))
    return placed.mapInArrow(run, ", ".join(f"{n} long" for n in [*names, "sequence_id", "offset"])).withColumnRenamed("id", id_col)
