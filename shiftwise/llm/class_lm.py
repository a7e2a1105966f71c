"""Language-model scores from Brown classes: exchange clustering and class n-grams."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, slices, staged

#: A word is frequent from one in so many tokens on. The exchange starts from the frequent words.
FREQUENT = 8192
#: Groups of the other words by their last two bytes, which the exchange moves whole, classes, and exchange sweeps.
ENDINGS, CLASSES, SWEEPS = 128, 64, 10
#: Imagined transitions that follow the classes' overall shares.
SMOOTH = 5.0
#: Log-likelihood by which another class must beat that of a word's ending.
STAY = 2.0
#: Tokens from which on a task starts the next chunk of texts.
CHUNK = 3 << 19
#: The token that ends a text; no word is empty.
END = b""


def words_of(text: str) -> list[bytes]:
    """Words between white space, with only A to Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split()


def ending_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _ending(word: str) -> Column:
    """``ending_of`` as a column."""
    return (F.crc32(F.substring(word, -2, 2)) % ENDINGS).cast("int")


def packed(codes: np.ndarray) -> bytes:
    """Compress 32-bit codes, equal bytes of all codes side by side."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def coded_texts(texts: DataFrame) -> DataFrame:
    """Texts of columns ``id`` and ``text`` in chunks, each with its own list of distinct words.

    ``codes`` are the places of a chunk's tokens in ``words``. They start with the end token, whose place
    is 0, and every text follows with its own one. ``uses`` counts the words without the first token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32

        def coded() -> pa.RecordBatch:
            codes = np.concatenate(rows)
            uses = np.bincount(codes[1:], minlength=len(places))
            values = ([chunk], [ids], [size + 1], [packed(codes)], [list(places)], [uses])
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, schema.types, strict=True)], schema=schema)

        ids, rows, size, places = [], [np.zeros(1, np.int32)], 0, _places()
        for batch in slices(batches):
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = list(map(places.__getitem__, words_of(text)))
                rows.append(np.array([*found, 0], np.int32))
                ids.append(key)
                size += len(found) + 1
                if size >= CHUNK:
                    yield coded()
                    chunk += 1
                    ids, rows, size, places = [], [np.zeros(1, np.int32)], 0, _places()
        if ids:
            yield coded()

    schema = pa.schema(
        [("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("size", pa.int64()), ("codes", pa.binary()),
         ("words", pa.list_(pa.binary())), ("uses", pa.list_(pa.int64()))]
    )
    types = "chunk long, ids array<long>, size long, codes binary, words array<binary>, uses array<long>"
    return staged(texts.select("id", "text").mapInArrow(run, types), "coded-texts", compression="zstd")


def _places() -> defaultdict[bytes, int]:
    """Give each new word the next place; the end token has the first."""
    places = defaultdict()
    places.default_factory = places.__len__
    places[END] = 0
    return places


def _frequent_words(coded: DataFrame, tokens: int) -> dict[bytes, int]:
    """Counts of the end token and of all words that are frequent in the whole of the texts.

    Such a word is frequent in one chunk at least, so only words that are so need to be counted.
    """
    rows = coded.select("size", F.explode(F.arrays_zip("words", "uses")).alias("w")).select("size", F.col("w.words").alias("word"), F.col("w.uses").alias("n"))
    likely = staged(rows.where((F.col("n") * FREQUENT >= F.col("size") - 1) | (F.col("word") == END)).select("word").distinct(), "likely-words")
    counts = rows.join(likely, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.where((F.col("n") * FREQUENT >= tokens) | (F.col("word") == END)).collect()}


def _symbols_of(words: list[bytes], symbols: dict[bytes, int]) -> np.ndarray:
    """Symbols of words: those from ``len(symbols)`` on stand for the endings of words that aren't frequent."""
    return np.array([s if (s := symbols.get(w)) is not None else len(symbols) + ending_of(w) for w in words], np.int64)


def _symbol_pairs(coded: DataFrame, symbols: dict[bytes, int]) -> DataFrame:
    """How often each symbol follows another one."""
    size = len(symbols) + ENDINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = _symbols_of(batch["words"][0].as_py(), symbols)[unpacked(batch["codes"][0].as_py(), batch["size"][0].as_py())]
            values, counts = np.unique(found[:-1] * size + found[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values // size), pa.array(values % size), pa.array(counts)], ["a", "b", "n"])

    pairs = coded.select("size", "codes", "words").mapInArrow(run, "a long, b long, n long")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _beside_classes(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol, how often each class comes after and before it: two numbers a symbol and class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(classes) * CLASSES), np.int64)
        for batch in batches:
            a, b, n = (batch[c].to_numpy() for c in ("a", "b", "n"))
            for side, cells in enumerate((a * CLASSES + classes[b], b * CLASSES + classes[a])):
                sums[side] += np.bincount(cells, n, sums.shape[1]).astype(np.int64)
        side, cell = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(cell), pa.array(sums[side, cell])], ["side", "cell", "n"])

    found = pairs.mapInArrow(run, "side long, cell long, n long").groupBy("side", "cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros((2, len(classes) * CLASSES))
    sums[found["side"].to_numpy(), found["cell"].to_numpy()] = found["n"].to_numpy()
    after, before = sums.reshape(2, len(classes), CLASSES)
    return after, before


def exchange_classes(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign symbols to classes so that class transitions explain the text best.

    Each sweep moves symbols to the class in which their neighbours' classes are likeliest, half of
    the symbols at a time so that neighbours don't swap places. Returns the best classes seen, the
    class transitions and the symbols' counts.
    """
    order = np.random.default_rng(0).permutation(size)
    classes = order % CLASSES
    best, best_fit = None, -np.inf
    for sweep in range(SWEEPS + 1):
        after, before = _beside_classes(pairs, classes)
        moves = np.zeros((CLASSES, CLASSES))
        np.add.at(moves, classes, after)
        uses = before.sum(axis=1)
        total = moves.sum(axis=0)
        fit = (moves * np.log(np.maximum(moves, 1))).sum() - 2 * (total * np.log(np.maximum(total, 1))).sum()
        if fit > best_fit:
            best, best_fit = (classes, moves, uses), fit
        links, weight = np.log(moves + 0.1), np.log(total + 1)
        gain = after @ links.T + before @ links - 2 * uses[:, None] * weight
        moving = (order + sweep) % 2 == 0
        classes = np.where(moving & (uses > 0), gain.argmax(axis=1), classes)
    return best


def _neighbours(coded: DataFrame, symbols: dict[bytes, int], classes: np.ndarray) -> DataFrame:
    """For each word of a chunk, a byte for the class before and one for the class after each of its uses.

    The bytes of frequent words, which have their classes, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = batch["words"][0].as_py()
            own, codes = _symbols_of(words, symbols), unpacked(batch["codes"][0].as_py(), batch["size"][0].as_py())
            beside = classes[own].astype(np.uint8)[codes]
            at = np.flatnonzero(own[codes] >= len(symbols))
            at = at[np.argsort(codes[at], kind="stable")]
            cells = np.stack([beside[at - 1], beside[at + 1] + np.uint8(CLASSES)], axis=1)
            ends = np.concatenate([[0], 2 * np.cumsum(np.bincount(codes[at], minlength=len(words)))]).astype(np.int32)
            found = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(cells.tobytes())])
            columns = [pa.array(words, pa.binary()), pa.array([batch["chunk"][0].as_py()] * len(words)), pa.array(range(len(words)), pa.int32()), found]
            yield from slices([pa.RecordBatch.from_arrays(columns, ["word", "chunk", "place", "beside"])], 10_000)

    return coded.select("chunk", "size", "codes", "words").mapInArrow(run, "word binary, chunk long, place int, beside binary")


def _word_classes(neighbours: DataFrame, uses: dict[bytes, int], symbols: dict[bytes, int], classes: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Give every word the class in which its neighbours' classes are likeliest; frequent words keep theirs.

    Returns a row for each word and chunk. One of a word's rows has the ``word`` and its count ``n``; they are null
    in the others. A task adds up the uses of a word as they arrive, and holds only the sums and the word's places.
    """
    links, weight = np.log(moves + 0.1), np.log(moves.sum(axis=0) + 1)
    width = 2 * CLASSES

    def settled(words: list[bytes], sums: np.ndarray, rows: list[pa.RecordBatch], word: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows of whole words; ``word`` is the place in ``words`` of each of the last rows, and those before are of the first word."""
        before, after = sums[:, :CLASSES], sums[:, CLASSES:]
        n = before.sum(axis=1)
        gain = after @ links.T + before @ links - 2 * n[:, None] * weight
        own = _symbols_of(words, symbols)
        gain[np.arange(len(words)), classes[own]] += STAY
        best = np.where(own < len(symbols), classes[own], gain.argmax(axis=1))
        n = np.array([uses.get(w, k) for w, k in zip(words, n.tolist(), strict=True)], np.int64)
        found = pa.Table.from_batches(rows).combine_chunks()
        word = np.concatenate([np.zeros(len(found) - len(word), word.dtype), word])
        named = pa.array(word, mask=np.diff(word, prepend=-1) == 0)
        columns = [pa.array(words, pa.binary()).take(named), found["chunk"], found["place"], pa.array(best[word], pa.int32()), pa.array(n).take(named)]
        yield from pa.table(columns, ["word", "chunk", "place", "class", "n"]).to_batches(10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rest, held = None, None, []  # the last word, which can go on in the next batch, with its sums and places
        for batch in slices(batches, 2000):
            coded = batch["word"].dictionary_encode()
            words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            lengths, cells = pc.binary_length(batch["beside"]).to_numpy(), np.frombuffer(b"".join(batch["beside"].to_pylist()), np.uint8)
            sums = np.bincount(np.repeat(word, lengths) * width + cells, minlength=len(words) * width).reshape(-1, width)
            if words[0] == last:
                sums[0] += rest
            elif held:
                yield from settled([last], rest[None], held, word[:0])
                held = []
            places, start = batch.select(["chunk", "place"]), int(np.searchsorted(word, len(words) - 1))
            if start:
                yield from settled(words[:-1], sums[:-1], [*held, places.slice(0, start)], word[:start])
                held = []
            held.append(places.slice(start))
            last, rest = words[-1], sums[-1].copy()
        if held:
            yield from settled([last], rest[None], held, word[:0])

    rows = neighbours.repartition("word").sortWithinPartitions("word")
    return staged(rows.mapInArrow(run, "word binary, chunk long, place int, class int, n long"), "word-classes", compression="zstd")


def _with_words(coded: DataFrame, words: DataFrame) -> DataFrame:
    """Bring the rows of ``words`` to their chunks, as the array ``found``."""
    values = [c for c in words.columns if c != "chunk"]
    return coded.join(words.groupBy("chunk").agg(F.collect_list(F.struct(*values)).alias("found")), "chunk")


def _by_place(found: pa.ListScalar, name: str) -> np.ndarray:
    """Values of a chunk's words in the order of their places; null is -1."""
    rows = found.values
    values = np.empty(len(rows), np.int64)
    values[rows.field("place").to_numpy()] = pc.fill_null(rows.field(name), -1).to_numpy()
    return values


def _class_moves(coded: DataFrame, words: DataFrame) -> np.ndarray:
    """How often each class follows another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            own = _by_place(batch["found"][0], "class")[unpacked(batch["codes"][0].as_py(), batch["size"][0].as_py())]
            counts = np.bincount(own[:-1] * CLASSES + own[1:], minlength=CLASSES**2)
            yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES**2), pa.int64()), pa.array(counts)], ["cell", "n"])

    chunks = _with_words(coded.select("chunk", "size", "codes"), words.select("chunk", "place", "class"))
    sums = chunks.select("size", "codes", "found").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    moves = np.zeros(CLASSES**2)
    moves[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return moves.reshape(CLASSES, CLASSES)


@dataclass
class ClassModel:
    """Class n-gram model: ``words`` with their classes and counts ``n``, and log10 chances by class.

    ``endings`` are the classes of words that training didn't see, by ending.
    """

    words: DataFrame
    tokens: int
    distinct: int
    endings: np.ndarray
    steps: np.ndarray


def fit_class_model(docs: DataFrame, text_col: str = "text") -> ClassModel:
    """Learn from all texts of ``docs``. The driver sees the frequent words and sums by class.

    Frequent words and the endings of the others are exchanged between classes first. Then every
    other word gets the class that suits its own neighbours best. The chance of a token is that of its
    class after the class before, times its share of the class's uses, with one use more for each word
    and for all unseen words of an ending together.
    """
    coded = coded_texts(docs.select(F.lit(None).cast("long").alias("id"), filled(text_col).alias("text")))
    tokens = coded.agg(F.coalesce(F.sum(F.col("size") - 1), F.lit(0))).first()[0]
    uses = _frequent_words(coded, tokens)
    symbols = {word: i for i, word in enumerate(sorted(uses.keys() | {END}))}
    classes, moves, _ = exchange_classes(staged(_symbol_pairs(coded, symbols), "symbol-pairs"), len(symbols) + ENDINGS)
    placed = _word_classes(_neighbours(coded, symbols, classes), uses, symbols, classes, moves)
    moves = _class_moves(coded, placed)
    words, endings = placed.where("n is not null").select("word", "class", "n"), classes[len(symbols) :]
    room, distinct = np.bincount(endings, minlength=CLASSES).astype(float), 0
    for own, n, size in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        room[own] += n + size
        distinct += size
    shares = (moves.sum(axis=0) + 1) / (moves.sum() + CLASSES)
    steps = np.log10((moves + SMOOTH * shares) / (moves.sum(axis=1, keepdims=True) + SMOOTH)) - np.log10(np.maximum(room, 1))
    return ClassModel(words, tokens, distinct, endings, steps)


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every text.

    Scores are log10 probabilities of the whole text with its end token; ``base_score`` is that of single
    tokens with one use more for each. Words meet their classes and counts in a join, so the
    vocabulary can grow with the corpus. A null text is empty, and an empty text is its end token;
    repeated rows are scored alike.
    """
    steps, single = model.steps, np.log10(model.tokens + model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            codes = unpacked(batch["codes"][0].as_py(), batch["size"][0].as_py())
            own, n = (_by_place(batch["found"][0], name) for name in ("class", "n"))
            ends = np.flatnonzero(codes == 0)
            own, codes = own[codes], codes[1:]
            uses = np.add.reduceat(np.log10(np.maximum(n, 0) + 1)[codes], ends[:-1])
            known = np.add.reduceat((n > 0)[codes], ends[:-1], dtype=np.int64)
            score = uses + np.add.reduceat(steps[own[:-1], own[1:]], ends[:-1])
            size = np.diff(ends)
            columns = [batch["ids"][0].values, *map(pa.array, (size, known, uses - size * single, score))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score"])

    coded = coded_texts(docs.select(F.col(id_col).cast("long").alias("id"), filled(text_col).alias("text")))
    unseen = F.element_at(F.array(*map(F.lit, model.endings.tolist())), _ending("word") + 1)
    words = coded.select("chunk", F.posexplode("words").alias("place", "word")).join(model.words, "word", "left")
    chunks = _with_words(coded.select("chunk", "ids", "size", "codes"), words.select("chunk", "place", F.coalesce("class", unseen).alias("class"), "n"))
    scored = chunks.select("ids", "size", "codes", "found").mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"), "base_score", "score"
    )
