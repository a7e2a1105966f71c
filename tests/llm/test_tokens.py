import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftwise.llm import byte_bpe, packing


@pytest.fixture(scope="module")
def other_library():
    tokenizer = Tokenizer.from_file(byte_bpe.vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("size", "overlap"), [(1 << 16, 1 << 10), (200, 40), (64, 8)])
def test_chunks_give_the_ids_of_whole_texts(odd_docs, ranks, other_library, size, overlap):
    coded = byte_bpe.encode_documents(odd_docs, ranks, size=size, overlap=overlap)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = byte_bpe.decode_documents(coded, ranks, keep_ids=True).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == other_library(texts[r.doc_id])
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_chunks_may_end_between_line_breaks_and_a_word(spark, ranks, other_library):
    texts = ["x" * i + " word.\n\nNext line" * 12 for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.encode_documents(docs, ranks, size=64, overlap=16).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == other_library(texts[r.doc_id])


def test_pieces_cover_documents_and_fill_windows(documents, odd_docs, ranks, other_library):
    for docs, repeated, padding in ((documents, {}, 0.01), (odd_docs, {4: 2}, 1)):
        rows = packing.pack_documents(docs, ranks).collect()
        texts = {r.doc_id: r.text for r in docs.collect()}
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for r in rows:
            by_doc[r.doc_id].append(r)
            by_sequence[r.sequence_id].append(r)
        assert by_doc.keys() == texts.keys()
        for key, pieces in by_doc.items():
            ids = np.array([*other_library(texts[key]), 0], "<u4")
            assert sum(p.length for p in pieces) == len(ids) * repeated.get(key, 1)
            for p in pieces:
                assert (zlib.crc32(ids[p.start : p.start + p.length].tobytes()), p.doc_tokens) == (p.ids_crc32, len(ids))
        for pieces in by_sequence.values():
            end = 0
            for p in sorted(pieces, key=lambda p: p.offset):
                assert p.offset == end
                end += p.length
            assert end <= 1024
        assert sum(r.length for r in rows) >= (1 - padding) * 1024 * len(by_sequence)


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(0)
    for histogram in (rng.integers(0, 50, 65), np.eye(65, dtype=int)[40] * 7, np.zeros(65, int)):
        histogram[0] = 0
        used = Counter()
        for times, part in packing.plan_windows(histogram, 64):
            assert times > 0
            assert sum(x * n for x, n in part.items()) <= 64
            used.update({x: times * n for x, n in part.items()})
        assert all(used[x] == histogram[x] for x in range(65))


def test_no_documents(no_docs, ranks):
    assert packing.pack_documents(no_docs, ranks).count() == 0
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0
