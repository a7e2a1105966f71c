import gzip
import hashlib
import itertools
import json
import math
import re
import tempfile
import time
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import pii, warc_zip

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test: no address, number or key belongs to anyone.
PERSONAL = [
    "a@b.c+d@e.f x@y..z q@r.s.", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255", "é😀 4111 1111 1111 1111 +1 (257) 555-4236, 4111-1111-1111-1112",
    "+1+12345678901 (((( +1 2 3 call (257) 555-4236", 'token = "abcdef0123456789abcdef"', "1" * 9000 + " a" + ".b" * 9000 + "@c" + ".d" * 9000, "", None,
]


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": kind == "ip" and all(int(p[-9:]) <= 255 for p in match.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15,
    }[kind]


def _plain(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if _valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_fixed_spans_match_plain_patterns(spark, documents):
    made_up = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(PERSONAL)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(made_up)
    found = pii.find_personal_data(docs).select("doc_id", pii.printed(F.filter("found", lambda s: s["base"])).alias("base"), pii.printed("found").alias("all"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: r.base for k, r in rows.items()} == {k: _plain(t) for k, t in texts.items()}
    assert "number" in rows[-4].all
    assert "credential" in rows[-5].all


def test_blocks_change_no_span(spark, documents, monkeypatch):
    made_up = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(PERSONAL + [" and, so ".join(PERSONAL[:5]) * 9])], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(made_up)
    whole = {r.doc_id: r.found for r in pii.find_personal_data(docs).collect()}
    kept = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    monkeypatch.setattr(pii, "BLOCK", pii.BLOCK.replace("1000", "40"))
    assert {r.doc_id: r.found for r in pii.find_personal_data(docs).collect()} == whole
    assert {r.doc_id: r.text for r in pii.redact(docs).collect()} == kept


def test_long_tables_of_numbers_take_seconds(spark):
    text = "\n".join(f"{i:07}, +1 257 555 {i % 10000:04}; a{i}@b.example" for i in range(34_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = pii.find_personal_data(docs).select(pii.printed(F.filter("found", lambda s: s["base"]))).first()[0]
    assert time.monotonic() - began < 100
    assert found == _plain(text)


def test_reliabilities_follow_labelers_that_agree():
    """Made-up votes: three labelers are right nine times in ten, the last one votes at random."""
    votes, right = defaultdict(int), defaultdict(int)
    for personal in (True, False):
        for pattern in itertools.product("+-", repeat=4):
            n = round(10_000 * math.prod(0.9 if (v == "+") == personal else 0.1 for v in pattern[:3]) / 2)
            votes["".join(pattern)] += n
            right["".join(pattern)] += n * personal
    chance = pii.reliabilities(votes)
    assert max(abs(chance[v] - right[v] / votes[v]) for v in votes) < 0.05


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*PERSONAL[:3], "nothing", None])], "doc_id long, text string")
    texts = [r.text for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert texts[0] == "<email><email> x@y..z <email>."
    assert texts[3:] == ["nothing", None]
    assert "4111 1111 1111 1111" not in texts[2]
    assert pii.redact(docs.where("false")).count() == 0


def test_archives_give_back_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(warc_zip, "PACKAGE", 2000)
    long_page = "<p>é</p>" * 500
    rows = [(5, "http://a.example/x y\r\nz", long_page), (3, None, long_page), (9, "u", "short"), (8, "u", "short"), (7, "u", None),
            (3, None, long_page), (None, "u", "no id" * 40), *((100 + i, f"u{i}", f"page {i} " * 60) for i in range(60))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    packages = warc_zip.write_packages(pages, tempfile.mkdtemp(prefix="run-"))
    assert packages.count() > 1
    got = warc_zip.read_packages(packages).collect()
    html = {k: (h or "").encode() for k, _, h in rows}
    assert sorted(str(r.id) for r in got) == sorted(str(k) for k, _, _ in rows)
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.id]), hashlib.sha256(html[r.id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.id == 5 else ("response", None))
        assert r.payload == (None if r.id == 5 else html[r.id])
    assert warc_zip.read_packages(warc_zip.write_packages(pages.where("false"), tempfile.mkdtemp(prefix="run-"))).count() == 0


def test_packages_with_several_archives_and_full_index_lines(spark):
    path, lines = tempfile.mkdtemp(prefix="run-") + "/other.wacz", []
    with zipfile.ZipFile(path, "w") as package:
        for key, name in enumerate(("a.warc.gz", "b.warc.gz")):
            page = f"page {key}".encode()
            data = gzip.compress(warc_zip.record(key, "u", page, hashlib.sha256(page).hexdigest(), None, "2024-01-01T00:00:00Z"))
            package.writestr(f"archive/{name}", data)
            lines.append(f"example)/{key} 20240101000000 " + json.dumps({"offset": "0", "length": str(len(data)), "filename": name}))
        package.writestr("indexes/index.cdxj", "\n".join(lines))
    rows = warc_zip.read_packages(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted((r.id, bytes(r.payload)) for r in rows) == [(0, b"page 0"), (1, b"page 1")]


def test_members_of_large_directories():
    path = tempfile.mkdtemp(prefix="run-") + "/many.zip"
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):  # needs the 64-bit directory
            package.writestr(f"m{i}", f"text {i}")
        with package.open("large", "w", force_zip64=True) as member:
            member.write(b"forced")
    system, inner = warc_zip.file_system(path)
    with system.open_input_file(inner) as file:
        members = warc_zip.zip_members(file)
        assert len(members) == 66_001
        for name, text in (("m0", b"text 0"), ("m65999", b"text 65999"), ("large", b"forced")):
            offset, length = members[name]
            assert file.read_at(length, offset) == text
    bad = path + ".txt"
    with open(bad, "w") as out:
        out.write("no archive")
    with warc_zip.file_system(bad)[0].open_input_file(bad) as file, pytest.raises(ValueError, match="not a ZIP"):
        warc_zip.zip_members(file)
