"""Byte-level BPE encoding and decoding of whole text columns."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, slices, staged

#: How the rank files' vocabularies cut a text into pre-tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a chunk, and of the text that it shares with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 3


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def share_encoding(spark: SparkSession, ranks_file: str):
    """Broadcast an encoding, whose size is its vocabulary, so that each worker builds it once."""
    return spark.sparkContext.broadcast(load_encoding(ranks_file))


def encode(text: str, encoding: tiktoken.Encoding) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit integers."""
    return array("I", encoding.encode_ordinary(text)).tobytes()


def _encode_column(df: DataFrame, shared, keep: str) -> DataFrame:
    """Replace column ``text`` by ``ids``; ``keep`` is the schema of the columns before it."""
    names = [part.split()[0] for part in keep.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [encode(text, shared.value) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(found, pa.binary())], [*names, "ids"])

    return df.select(*names, "text").mapInArrow(run, f"{keep}, ids binary")


def _chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Cut long texts into chunks that run on into the next one, with a number for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                starts = range(0, len(text), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts)), pa.array([key] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int64()),
                     pa.array([text[a : a + size + overlap] for a in starts])],
                    ["row", "id", "chunk", "text"],
                )
                row += 1

    return texts.mapInArrow(run, "row long, id long, chunk long, text string")


def _boundaries(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Pre-tokenise each chunk by itself; ``head`` and ``tail`` are the boundaries in its shared ends.

    Both count from the start of the shared text. Those that the end of the chunk may have moved
    are left out, and those after white space, which splits otherwise where a text ends.
    """
    split = SPLIT_PATTERN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(split)
        for batch in batches:
            heads, tails = [], []
            for text in batch["text"].to_pylist():
                starts = [m.start() for m in pattern.finditer(text) if m.start() < len(text) - LOOKAHEAD]
                starts = [a for a in starts if a == 0 or not text[a - 1].isspace()]
                heads.append([a for a in starts if a < overlap])
                tails.append([a - size for a in starts if a >= size])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["chunk"], pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                ["row", "chunk", "head", "tail"],
            )

    return chunks.mapInArrow(run, "row long, chunk long, head array<int>, tail array<int>")


def encode_long_texts(texts: DataFrame, shared, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode texts of columns ``id`` and ``text`` in chunks that different tasks can take.

    Two neighbouring chunks are cut at the first boundary that both find in the text they share:
    from there on they cut alike. Chunks without such a boundary stay together.
    """
    chunks = staged(_chunks(texts, size, overlap), "text-chunks").repartition("row", "chunk")
    order = Window.partitionBy("row").orderBy("chunk")
    meeting = F.array_min(F.array_intersect(F.lag("tail").over(order), F.col("head")))
    cuts = (
        _boundaries(chunks, size, overlap)
        .withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(meeting))
        .select("row", "chunk", "start", F.lead("start").over(order).alias("next"), F.count("start").over(order).alias("piece"))
    )
    begin = F.coalesce("start", F.lit(0))
    pieces = (
        chunks.join(cuts, ["row", "chunk"])
        .withColumn("text", F.substring("text", begin + 1, F.lit(size) + F.coalesce("next", F.lit(0)) - begin))
        .groupBy("row", "id", "piece")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "text"))), lambda x: x["text"]), "").alias("text"))
    )
    coded = _encode_column(pieces, shared, "row long, id long, piece long")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])
    whole = F.aggregate(parts, F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b))
    return coded.groupBy("row", "id").agg(whole.alias("ids")).select("id", "ids")


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Return id and ``ids`` of every text: little-endian unsigned 32-bit token ids.

    No special tokens are added or recognised. A null or empty text has no ids; repeated rows
    give repeated results. Texts above ``size`` characters are encoded in overlapping chunks.
    """
    shared = share_encoding(docs.sparkSession, ranks_file)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text"))
    long_text = F.length("text") > size
    short = _encode_column(texts.where(~long_text), shared, "id long")
    return short.unionByName(encode_long_texts(texts.where(long_text), shared, size, overlap)).withColumnRenamed("id", id_col)


def decode_documents(
    coded: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids", keep_ids: bool = False
) -> DataFrame:
    """Return id and ``decoded``, the joined bytes of the tokens in ``ids_col``, and ``ids`` if kept.

    Null ids give no bytes.
    """
    shared = share_encoding(coded.sparkSession, ranks_file)
    names = ["id", "ids"] if keep_ids else ["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = shared.value
        for batch in slices(batches):
            texts = [encoding.decode_bytes(array("I", ids or b"").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.binary())], [*names, "decoded"])

    rows = coded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    schema = f"id long, {'ids binary, ' * keep_ids}decoded binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
