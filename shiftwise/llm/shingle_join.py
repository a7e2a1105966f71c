"""Documents that share most of their word sequences, found by an exact similarity join.

Sets are similar when their intersection is at least ``percent`` hundredths of their union, so two similar
sets differ in few shingles. The shingles are dealt into so many segments that the differences cannot
reach all of them: similar sets agree in a segment. Sets that agree in one are compared in full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.components import connected
from shiftwise.llm.tables import filled, slices, staged

#: Work of comparing two sketches, measured in signature rows.
COMPARISON = 0.01
#: Signatures of a set that tell whether a pair has met before.
FIRST = 32


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a UTF-8 text.

    A shorter text is one shingle, one without words has none. Only A to Z are lower-cased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for at in range(width):
        joined = _mixed(joined) + hashes[at : at + len(joined)]
    return np.unique(_mixed(joined))


def code_of(shingles: np.ndarray) -> int:
    """Signed 64-bit code of a set."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


class Segments:
    """How sets of each size are cut into segments.

    A size band ends where a set could no longer be similar to the band's smallest, so similar sets lie in
    one band or in neighbouring ones. Scheme ``k`` joins band ``k`` with itself and with the next one.
    """

    def __init__(self, percent: int):
        self.percent, self.uppers = percent, [1]
        while self.uppers[-1] < 1 << 40:
            self.uppers.append((self.uppers[-1] + 1) * 100 // percent)
        self.spares: set[int] = set()

    def band(self, size: int) -> int:
        return bisect_left(self.uppers, size)

    def most(self, band: int) -> int:
        """Shingles in which two similar sets of a scheme can differ at most."""
        upper = self.uppers[band]
        return (upper + upper * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def allocate(self, sets: dict[int, int]) -> None:
        """Choose for each scheme the cheaper way to index it, given the number of sets by band.

        Either every segment must agree as a whole, or segments are twice as large and may differ in one
        shingle, which takes a signature for every shingle left out. The first way has fewer signatures. Its
        segments are smaller, so more of them are empty, and all sets with the same empty segment meet.
        """
        for band, upper in enumerate(self.uppers):
            units, many = self.most(band) + 1, sets.get(band, 0) + sets.get(band + 1, 0)
            held = upper / units
            whole = units * (1 + COMPARISON * many * exp(-held))
            spared = upper + units / 2 * (1 + COMPARISON * many * (1 + 2 * held) * exp(-2 * held))
            if spared < whole:
                self.spares.add(band)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of a set's segments in the two schemes of its band."""
        band = self.band(len(shingles))
        return np.concatenate([self._in_scheme(shingles, b) for b in (band - 1, band) if b >= 0 and self.most(b)] or [shingles[:0]])

    def _in_scheme(self, shingles: np.ndarray, scheme: int) -> np.ndarray:
        spare = scheme in self.spares
        segment = (shingles % np.uint64(self.most(scheme) + 1)).astype(np.int64) // (1 + spare)
        count = self.most(scheme) // (1 + spare) + 1
        order = np.argsort(segment, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles[order])])
        ends = np.searchsorted(segment[order], np.arange(count + 1))
        names = _mixed(np.arange(count, dtype=np.uint64) + np.uint64(scheme << 40))
        held = names + sums[ends[1:]] - sums[ends[:-1]]
        return _mixed(np.concatenate([held, held[segment] - shingles]) if spare else held)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Bits that tell whether an odd number of shingles falls on each place.

        Every shingle in which two sets differ changes one bit, so sets differ in no fewer shingles than bits.
        """
        bits = 64 << max(0, (self.most(self.band(len(shingles))) // 8).bit_length())
        odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _prints(docs: DataFrame, width: int, segments: Segments) -> DataFrame:
    """Each document's set: its code, size, size band and sketch; null where it has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, width) for t in batch["text"].to_pylist()]
            columns = [
                batch["id"], pa.array([code_of(s) if len(s) else None for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()),
                pa.array([segments.band(len(s)) for s in sets], pa.int32()),
                pa.array([segments.sketch(s) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "code", "size", "band", "sketch"])

    return docs.mapInArrow(run, "id long, code long, size long, band int, sketch array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in order of signature and code: every code of a signature with the smallest one."""
    signature = low = None
    for batch in batches:
        signatures, codes = (batch[c].to_numpy() for c in ("signature", "code"))
        if not len(codes):
            continue
        fresh = np.concatenate([[signature is None or signatures[0] != signature], signatures[1:] != signatures[:-1]])
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(codes)), -1))
        lows = np.where(start < 0, 0 if low is None else low, codes[start])
        signature, low = signatures[-1], lows[-1]
        other = codes != lows
        yield pa.RecordBatch.from_arrays([pa.array(a[other]) for a in (signatures, lows, codes)], ["signature", "low", "code"])


def _members(docs: DataFrame, width: int, segments: Segments) -> DataFrame:
    """Sets that share a signature with another set: ``signature``, the smallest code there, and ``code``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text give the same signatures
        for batch in slices(batches):
            found, codes = [np.empty(0, np.uint64)], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, width)
                code = code_of(shingles)
                if len(shingles) and code not in seen:
                    seen.add(code)
                    found.append(segments.signatures(shingles))
                    codes.append(code)
            owners = np.repeat(np.array(codes, np.int64), [len(f) for f in found[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owners)], ["signature", "code"])

    signed = docs.select("text").mapInArrow(run, "signature long, code long")
    ordered = signed.repartition("signature").sortWithinPartitions("signature", "code")
    return ordered.mapInArrow(_shared, "signature long, low long, code long").distinct()


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar by their sizes and sketches."""

    def halved(sketch: Column, other: Column) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        folded = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), folded).otherwise(sketch)

    a, b = F.col("a_sketch"), F.col("b_sketch")
    differ = F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    small, large = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    return (small * 100 >= large * percent) & (apart * (100 + percent) <= (small + large) * (100 - percent))


def _named(sets: DataFrame, name: str, *more: str) -> DataFrame:
    return sets.select(F.col("code").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("size", "sketch", *more)))


def _still_apart(left: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets from different groups that share a signature and may be similar.

    Sets with much text in common share very many signatures. A pair is left out where both sets have a smaller
    signature in common among the first ones of each, so it is listed about once and at least once.
    """
    firsts = left.groupBy("code").agg(F.slice(F.sort_array(F.collect_set("signature")), 1, FIRST).alias("first"))
    sets = grouped.join(firsts, "code")
    a, b = (left.join(_named(sets, n, "root", "first"), F.col("code") == F.col(n)).drop("code") for n in ("a", "b"))
    met = F.coalesce(F.array_min(F.array_intersect("a_first", "b_first")) < F.col("signature"), F.lit(False))
    apart = (F.col("a") < F.col("b")) & (F.col("a_root") != F.col("b_root")) & _may_link(percent)
    return a.join(b, "signature").where(apart & ~met).select("a", "b")


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` of set codes (a, b) whose shingles are similar, compared in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_set(t, width) for t in batch["text"].to_pylist()]
            shingles = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(map(code_of, found), pa.int64()), shingles], ["code", "shingles"])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    wanted = sets.join(ends, "code", "left_semi").select(F.col("id").alias("wanted"))
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    full = staged(texts.select("text").mapInArrow(run, "code long, shingles array<long>"), "shingle-sets")
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - common
    return (
        pairs.join(full.select(F.col("code").alias("a"), F.col("shingles").alias("x")), "a")
        .join(full.select(F.col("code").alias("b"), F.col("shingles").alias("y")), "b")
        .where(common * 100 >= union * percent)
        .select("a", "b")
    )


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """Group documents linked by steps of similar sets of ``width``-word shingles.

    Returns id, ``n_shingles`` (the size of its set) and ``component_id``, the smallest id that can be reached.
    A document without words, also one with a null text, is linked with nothing. Rows that repeat an id stay; a
    null id is a component's id only if the component has no other.

    Equal sets are one set from the start. Sets that share a signature are first compared with the smallest
    code among them, which joins most groups of near copies. Of the rest, only sets that are still apart
    are compared with each other, so the pairs within a group are never listed. Sets and shingles are told apart by
    64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).cast("binary").alias("text"))
    segments = Segments(percent)
    prints = staged(_prints(texts, width, segments), "shingle-prints")
    sets = staged(
        prints.where("code is not null").groupBy("code").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("size", "band", "sketch"))),
        "distinct-sets",
    )
    segments.allocate({r["band"]: r["count"] for r in sets.groupBy("band").count().collect()})
    members = staged(_members(texts, width, segments), "shared-segments")

    first = members.select(F.col("low").alias("a"), F.col("code").alias("b")).distinct()
    first = first.join(_named(sets, "a"), "a").join(_named(sets, "b"), "b").where(_may_link(percent)).select("a", "b")
    links = staged(_verified(texts, sets, staged(first, "first-pairs"), width, percent), "first-links")

    groups = connected(links)
    grouped = staged(sets.join(groups, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("component", "code")), "set-roots")
    rooted = members.join(grouped.select("code", "root"), "code")
    apart = rooted.groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    left = staged(members.join(apart, "signature", "left_semi").select("signature", "code"), "segments-apart")
    rest = _still_apart(left, grouped, percent).distinct()
    more = _verified(texts, sets, staged(rest, "further-pairs"), width, percent)

    final = connected(links.unionByName(more))
    rooted = sets.join(final, F.col("code") == F.col("node"), "left").select("code", "id", F.coalesce("component", "code").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = staged(rooted.join(least, "root").select("code", "component_id"), "set-components")
    return prints.join(named, "code", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
