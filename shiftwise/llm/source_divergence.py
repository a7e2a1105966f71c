"""How far the word use of each source is from that of the other sources in its language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, slices, staged
from shiftwise.llm.transducer import Transducer, Vocabulary, build

#: Runs of letters: ASCII letters and every character beyond ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Added to every count, so that a term which a source lacks has a share as well.
SMOOTHING = 5
#: Shares are whole billionths.
SCALE = 1_000_000_000
#: Terms in one transducer, and terms whose shares are compared in one go.
RANGE, BLOCK = 1 << 16, 1 << 10
#: Terms whose counts or places a task keeps at a time.
KEPT = 1 << 18
#: Bytes of transducers that a task holds at once; a larger vocabulary takes further passes over the texts.
HELD = 64 << 20

SHARDS = "lang string, head binary, terms long, labels binary, first binary, targets binary, skipped binary"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, with only A to Z lower-cased."""
    return TERM.findall(text.lower())


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each term of a language occurs; in parts, if there are very many terms."""
    seen: dict[str, Counter] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()), pa.array(terms.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])
        seen.clear()

    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            seen.setdefault(lang, Counter()).update(set(terms_of(text)))
        if sum(map(len, seen.values())) > KEPT:
            yield from told()
    yield from told()


def _transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A transducer for each language in a sorted range of (lang, term) rows."""
    rows = (row for b in batches for row in zip(b["lang"].to_pylist(), b["term"].to_pylist(), strict=True))
    for lang, group in groupby(rows, key=lambda row: row[0]):
        terms = [term for _, term in group]
        row = {"lang": lang, "head": terms[0], "terms": len(terms), **build(terms)._asdict()}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("lang", pa.string()), ("head", pa.binary()), ("terms", pa.int64()), *((f, pa.binary()) for f in Transducer._fields)]))


def build_vocabulary(texts: DataFrame, min_documents: int) -> DataFrame:
    """Transducers of the terms that at least ``min_documents`` texts of a language hold.

    One row per language and range of terms: its first term, number of terms, the ordinal of the first
    one within the language, and the transducer's buffers.
    """
    held = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term binary, n long")
    kept = staged(held.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).drop("n"), "kept-terms")
    ranges = kept.repartitionByRange(kept.count() // RANGE + 1, "lang", "term").sortWithinPartitions("lang", "term")
    shards = staged(ranges.mapInArrow(_transducers, SHARDS), "term-transducers")
    earlier = Window.partitionBy("lang").orderBy("head").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("offset", F.coalesce(F.sum("terms").over(earlier), F.lit(0)))


def _loads(shards: DataFrame) -> Iterator[dict[str, Vocabulary]]:
    """The transducers by language, in loads of at most ``HELD`` bytes (a single range is far smaller)."""
    size = sum((F.length(f) for f in Transducer._fields), F.lit(0))
    load, total = [], 0
    for row in shards.select("lang", "head", size.alias("size")).orderBy("lang", "head").collect():
        if load and total + row["size"] > HELD:
            yield _load(shards, load)
            load, total = [], 0
        load.append((row["lang"], bytes(row["head"])))
        total += row["size"]
    if load:
        yield _load(shards, load)


def _load(shards: DataFrame, keys: list[tuple[str, bytes]]) -> dict[str, Vocabulary]:
    place = F.struct("lang", "head")
    low, high = (F.struct(F.lit(lang).alias("lang"), F.lit(head).alias("head")) for lang, head in (keys[0], keys[-1]))
    found: dict[str, list] = {}
    for row in shards.where((place >= low) & (place <= high)).collect():
        parts = Transducer(*(bytes(row[f]) for f in Transducer._fields))
        found.setdefault(row["lang"], []).append((bytes(row["head"]), row["offset"], parts))
    return {lang: Vocabulary(ranges) for lang, ranges in found.items()}


def recount(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences of each kept term by language and source: ``lang``, ``source``, ``ordinal``, ``n``.

    All texts stream through the transducers of their language. Each task adds up its own counts first.
    """
    spark = texts.sparkSession
    counted = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    for load in _loads(shards):
        sent = spark.sparkContext.broadcast(load)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            places: dict[str, dict[bytes, int]] = {lang: {} for lang in sent.value}  # of terms found so far
            groups: dict[tuple[str, str], Counter] = {}

            def told() -> Iterator[pa.RecordBatch]:
                for (lang, source), found in groups.items():
                    found.pop(None, None)  # terms outside the vocabulary
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                         pa.array(found, pa.int64()), pa.array(found.values(), pa.int64())], ["lang", "source", "ordinal", "n"])
                groups.clear()

            for batch in slices(batches):
                texts: dict[str, list[tuple[str, list[bytes]]]] = {}
                for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                    if lang in places:
                        texts.setdefault(lang, []).append((source, terms_of(text)))
                for lang, read in texts.items():
                    known = places[lang]
                    known.update(sent.value[lang].find(set().union(*(terms for _, terms in read)) - known.keys()))
                    for source, terms in read:
                        groups.setdefault((lang, source), Counter()).update(map(known.get, terms))
                if sum(map(len, groups.values())) > KEPT:
                    yield from told()
                if sum(map(len, places.values())) > KEPT:
                    for known in places.values():
                        known.clear()
            yield from told()

        part = texts.mapInArrow(run, counted.schema).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
        counted = counted.unionByName(staged(part, "term-counts"))
        sent.unpersist()
    return counted


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down plus one, in exact whole numbers."""
    above = f"cast({SCALE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0))"
    return F.expr(f"1 + ({above}) div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of every two sources of a language over one block of terms."""
    width = min(BLOCK, int(rows["terms"].iloc[0]) - BLOCK * int(rows["block"].iloc[0]))
    rows = rows.sort_values("source")
    shares = np.repeat(rows["absent"].to_numpy(np.int64)[:, None], width, axis=1)
    for at, (places, values) in enumerate(zip(rows["places"], rows["shares"], strict=True)):
        if places is not None:
            shares[at, places] = values
    names = rows["source"].to_numpy()
    apart = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(names) - 1)]
    first = np.repeat(names[:-1], np.arange(len(names) - 1, 0, -1))
    second = np.concatenate([names[i + 1 :] for i in range(len(names))])
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": first, "b": second, "value": np.concatenate([*apart, np.empty(0, np.int64)])})


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Every source of a language with every other one and the sum of their differences.

    Terms are compared in blocks, each a small dense matrix of sources by terms, since all pairs of
    sources are the result itself. Terms that a source lacks count with their smoothed share.
    """
    blocks = groups.where("terms > 0").select(
        "lang", "source", "terms", share("0", "total", "terms").alias("absent"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(terms - 1) div {BLOCK}"))).alias("block"),
    )
    present = shares.groupBy("lang", "source", F.expr(f"ordinal div {BLOCK}").alias("block")).agg(
        F.collect_list(F.struct((F.col("ordinal") % BLOCK).alias("place"), "p")).alias("found")
    )
    dense = blocks.join(present, ["lang", "source", "block"], "left").select(
        *blocks.columns, F.col("found.place").alias("places"), F.col("found.p").alias("shares"))
    apart = dense.groupBy("lang", "block").applyInPandas(_distances, "lang string, a string, b string, value long")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source <> item")
    pairs = pairs.withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")})
    return pairs.join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = 30,
    top: int = 50,
) -> DataFrame:
    """Compare the word use of sources: with each other, and with their language as a whole.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` lists every
    other source of the language by the sum of differences in term shares. Part ``term`` lists the
    ``top`` terms that a source uses more than its language does. Equal values are in order of the item's bytes.

    Terms in fewer than ``min_documents`` documents of a language are left out. A null text, language
    or source is the empty one; rows that repeat a document count again. A source without terms
    still takes part in the pairs, and an empty table gives an empty result.
    """
    texts = docs.select(
        filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).cast("binary").alias("text"))
    shards = build_vocabulary(texts, min_documents)
    counts = recount(texts, shards)
    sizes = shards.groupBy("lang").agg(F.sum("terms").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))),
        "source-totals",
    )
    whole = counts.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang", "ordinal")))
    shares = staged(
        whole.join(groups, ["lang", "source"]).select(
            "lang", "source", "ordinal", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")),
        "term-shares",
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(groups, shares).withColumn("rank", F.row_number().over(order))
    leading = (
        shares.where("p > q").select("lang", "source", "ordinal", (F.col("p") - F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")))
        .where(F.col("rank") <= top)
    )
    named = leading.join(_listed(shards), ["lang", "ordinal"]).withColumn("item", F.col("term").cast("string"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        named.withColumn("part", F.lit("term")).select(*columns))


def _listed(shards: DataFrame) -> DataFrame:
    """Every kept term with its ordinal, read back from the transducers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            terms = pa.array(Transducer(*(row[f] for f in Transducer._fields)).terms(), pa.binary())
            places = pa.array(np.arange(row["offset"], row["offset"] + len(terms)))
            yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(terms), pa.string()), places, terms], ["lang", "ordinal", "term"])

    return shards.mapInArrow(run, "lang string, ordinal long, term binary")
