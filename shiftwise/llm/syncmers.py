"""Document fingerprints from closed syncmers, and their likeness to neighbouring documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, slices

#: Bytes of a k-mer and of the substrings compared inside it.
K, S = 16, 6
#: Bytes by which distances between matching anchors may differ in a group, and anchors that make a group.
DRIFT, SEVERAL = 256, 4
#: Odd multipliers of the hashes.
SPREAD, CHAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes hashed in one go.
SLICE = 1 << 20
#: Texts whose fingerprints a task holds at a time.
TOGETHER = 100
LOWEST = -(1 << 63)
#: Bits of an anchor's position, below those of its hash.
LOW, PLACE = np.uint64(32), np.uint64(0xFFFFFFFF)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * SPREAD
    values ^= values >> np.uint64(32)
    return values * CHAIN


def _slice_anchors(data: np.ndarray, start: int) -> np.ndarray:
    inner = data[: len(data) - S + 1].astype(np.uint64)
    for j in range(1, S):
        inner = (inner << np.uint64(8)) | data[j : len(data) - S + 1 + j]
    order = _mixed(inner)
    window = K - S + 1
    least, width = order, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    n = len(least)
    at = np.flatnonzero((order[:n] == least) | (order[window - 1 :] == least))
    hashes = order[at]
    for j in (S, K - S):
        hashes = _mixed(hashes ^ inner[at + j])
    return hashes >> LOW << LOW | (at + start).astype(np.uint64)


def anchors(text: str) -> np.ndarray:
    """All anchors of a text, sorted: 32 bits of hash above 32 bits of byte position.

    A k-mer is an anchor when the smallest of its inner substrings is its first or its last one.
    That depends on nothing around it, so a passage keeps its anchors wherever it stands and however
    long the text is. A text shorter than a k-mer is one anchor; the empty text has none.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    if len(data) < K:
        data = np.concatenate([data, np.zeros(K - len(data), np.uint8)])
        return _mixed(_mixed(data.view("<u8")[:1]) ^ data.view("<u8")[1:]) >> LOW << LOW
    return np.sort(np.concatenate([_slice_anchors(data[a : a + SLICE + K - 1], a) for a in range(0, len(data) - K + 1, SLICE)]))


def _numbered(found: np.ndarray) -> np.ndarray:
    """Hashes of sorted anchors, with the number of earlier anchors of the same hash in place of the position."""
    hashes = found >> LOW
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes << LOW | (np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found)))).astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common anchors, from 0 to 1, of two texts.

    Common anchors count when several lie equally far apart, up to ``DRIFT`` bytes, so passages count
    that were moved or stand behind an insertion. Those at the usual distance count even if they are
    few. Anchors of a repeated passage meet in their order. Two empty texts are alike, an empty and
    another text are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(_numbered(a), _numbered(b), assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    shift = np.sort((a[i] & PLACE).astype(np.int64) - (b[j] & PLACE).astype(np.int64))
    group = np.searchsorted(shift, shift + DRIFT, "right") - np.searchsorted(shift, shift - DRIFT)
    usual = np.abs(shift - shift[len(shift) // 2]) <= DRIFT
    return 2 * int((usual | (group >= SEVERAL)).sum()) / (len(a) + len(b))


def printed(found: np.ndarray) -> str:
    """Anchors as text: 8 hex digits of the hash and the position in hex, joined by dots."""
    signs = np.full((len(found), 17), ord("."), np.uint8)
    signs[:, :16] = np.frombuffer(found.astype(">u8").tobytes().hex().encode(), np.uint8).reshape(-1, 16)
    shown = np.ones(signs.shape, bool)
    for digit in range(1, 8):  # no leading zeros of the position
        shown[:, 15 - digit] = (found & PLACE) >> np.uint64(4 * digit) > 0
    return signs[shown].tobytes().decode()[:-1]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id and ``fingerprint`` of every text. A null text is the empty one; its fingerprint is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TOGETHER):
            found = [printed(anchors(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.string())], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, fingerprint string").withColumnRenamed("id", id_col)


def _beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents out by descending id so that each stands before the next one in its task.

    Ranges of ids follow the ids' quantiles. The first document of a range also goes, as ``guest``,
    to the end of the range before it, and the first of all to the end of the last range. The
    driver sees two numbers for each range.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), filled(text_col).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = texts.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(-np.searchsorted(bounds, keys.to_numpy(), "left"))

    firsts = texts.groupBy(range_of("key").alias("range")).agg(F.max("key")).orderBy("range").collect()
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}

    @F.pandas_udf("long")
    def guest_of(keys: pd.Series) -> pd.Series:
        return keys.map(before).astype("Int64")

    own = F.struct(range_of("key").alias("range"), F.lit(False).alias("guest"))
    other = F.struct(guest_of("key").alias("range"), F.lit(True).alias("guest"))
    dealt = texts.withColumn("place", F.explode(F.array(own, other))).where("place.range is not null")
    return (
        dealt.select("place.range", "place.guest", "id", "key", "text")
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("key"), F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and the text with its second half taken from the next document.

    The next document is the one with the next smaller id, and the first one after the last. The
    last ``floor(n_chars / 2)`` characters give way to as many from its start, or all it has. Returns
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document. Null texts are empty, a null
    id comes last, and rows that repeat an id follow one another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before: range, id, text and anchors; None after a guest
        for batch in slices(batches, TOGETHER):
            rows = []
            columns = (batch[n].to_pylist() for n in ("range", "guest", "id", "text"))
            for place, guest, key, text in zip(*columns, strict=True):
                if guest and (held is None or held[0] != place):
                    continue  # a further row of the guest's id
                found = anchors(text)
                if held is not None:
                    _, before, own, mine = held
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    new = anchors(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((before, len(own), digest, printed(mine), printed(new), likeness(mine, new), likeness(mine, found)))
                held = None if guest else (place, key, text, found)
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    schema = pa.schema(
        [("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    types = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = _beside_next(docs, id_col, text_col).select("range", "guest", "id", "text")
    return rows.mapInArrow(run, types).withColumnRenamed("id", id_col)
