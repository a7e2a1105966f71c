"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.components import connected
from shiftwise.llm.tables import filled, staged, unused

#: Reference fingerprints of the distance table: runs of set bits of several lengths and places,
#: so that each distance tells the number of set bits in one part of a fingerprint.
PIVOTS = np.array(
    [0, 0xFFFFFFFF, 0xFFFF0000FFFF, 0xFF00FF00FF00FF, 0x0F0F0F0F0F0F0F0F, 0x3333333333333333,
     0x5555555555555555, 0x6996966996696996],
    dtype=np.uint64,
)
#: Fingerprints compared in one go; larger buckets are dealt out as pairs of blocks.
BLOCK = 4096
#: Shingles whose bits are counted in one go.
SLICE = 1 << 16


def fingerprint(text: str, width: int, seed: int) -> int:
    """SimHash of the ``width``-word shingles of a text, as an unsigned 64-bit number.

    A bit is set when more than half of the shingle hashes set it. A text with fewer words is
    one shingle; a text without words has fingerprint 0. Only A to Z are lower-cased.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - width + 1)
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), last.tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        bits = np.unpackbits(hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, seed: int = 42, row: Column | None = None
) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every document; a null text is the empty one.

    ``row`` is an optional text that goes with each document into a column of that name.
    """
    names = ["id"] if row is None else ["id", "row"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, width, seed) for t in batch["text"].to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), values], [*names, "fingerprint"])

    carried = [] if row is None else [row.alias("row")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), *carried, filled(text_col).alias("text"))
    return texts.mapInArrow(run, texts.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def _near_in(values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links (root, member) that connect the given distinct fingerprints as all close pairs do.

    Members leave the search once they are reached, so a dense group costs little more than
    its size and never lists its pairs. A pair is discarded when its distances to some pivot
    differ by more than ``most``; the survivors are verified bit by bit.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, links = np.arange(len(values)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            x = queue.pop()
            close = left[np.abs(table[left] - table[x]).max(axis=1) <= most]
            close = close[np.bitwise_count(values[close] ^ values[x]) <= most]
            if len(close):
                left = np.setdiff1d(left, close, assume_unique=True)
                queue.extend(close.tolist())
                links.extend((int(root), int(c)) for c in close)
    return links


def _bands(most: int) -> tuple[list[int], int]:
    """Masks of the fingerprint's bands, and how many of them equal a close pair's partner."""
    count = most + 2
    edges = np.linspace(0, 64, count + 1).round().astype(int)
    return [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True)], count - most


def near_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links between distinct fingerprints that connect exactly what all pairs within ``most`` bits connect.

    A pair that differs in at most ``most`` of ``most + 2`` bands agrees in two of them, so each
    fingerprint goes into one bucket for every two bands. Buckets above ``BLOCK`` fingerprints are
    cut into blocks, and every pair of blocks becomes a bucket of its own.
    """
    masks, agree = _bands(most)
    signed = [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(masks, agree))]
    keys = F.array(*(F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    rows = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    large = staged(
        rows.groupBy("band", "bits").count().where(F.col("count") > BLOCK)
        .select("band", "bits", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")),
        "large-buckets",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        rows.join(large, ["band", "bits"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - 1)))
        .select("fingerprint", "band", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
            values = table["fingerprint"].to_numpy().view(np.uint64)
            pairs = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b - a > 1:
                    own = values[a:b]
                    pairs.extend((own[x], own[y]) for x, y in _near_in(own, most))
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            columns = [held[c].to_numpy() for c in ("band", "bits", "i", "j")]
            fresh = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            cuts = np.concatenate([[0], np.flatnonzero(fresh) + 1])
            if len(cuts) > 1:  # the last bucket may go on in the next batch
                yield links(held, cuts)
                held = held.slice(cuts[-1])
        if held is not None and len(held) > 1:
            yield links(held, np.array([0, len(held)]))

    keys = ["band", "bits", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _components(prints: DataFrame, most: int) -> DataFrame:
    """``prints`` with ``root``, a fingerprint that names the component, and ``component_id``, its smallest id."""
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    groups = connected(near_links(distinct.select("fingerprint"), most))
    rooted = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    least = staged(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "component-ids")
    named = staged(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 3,
    seed: int = 42,
    most: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most`` differing bits.

    Returns id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that can be
    reached. Copies share a fingerprint and take part in the search once. Null and empty texts
    have fingerprint 0 and are linked like any other; rows that repeat an id stay, a null id is never
    a component's id unless the component has no other.
    """
    prints = staged(fingerprints(docs, id_col, text_col, width, seed), "fingerprints")
    return _components(prints, most).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, seed: int = 42, most: int = 3
) -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns.

    It is the row with the smallest id; one without an id stays only if no other has one. Rows are told apart by
    id and text together, so a repeated id takes no other document along, and of equal rows one stays.
    """
    row = F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(" "), filled(text_col)))
    groups = _components(staged(fingerprints(docs, id_col, text_col, width, seed, row), "fingerprints"), most)
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    name = unused(docs, "row")
    kept = groups.groupBy("root").agg(first.alias("first")).select(F.col("first.row").alias(name))
    return docs.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
