"""Streams and the incremental recorder survive a stop and restart without loss or repetition."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from shiftwise.streaming.attendance import live_status, recorded_rows, run_attendance_stream
from shiftwise.streaming.ledgers import stream_audit_log


def _landing(spark, folder, name, parts, redeliver=True):
    """Split an input table into arrival-ordered files; the last file repeats some earlier rows."""
    land = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(f"{folder}/{name}.parquet")
    table = table.sort_by("id")
    size = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if redeliver:
        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 25)])
    return land, chunks


def _drop(spark, land, name, i, chunk):
    pq.write_table(chunk, os.path.join(land, f"{name}-{i:03d}.parquet"))


def test_punch_stream_restart_equals_one_run(spark, tiny):
    land, chunks = _landing(spark, tiny, "punches", 4)
    out = tempfile.mkdtemp(prefix="run-") + "/stream"
    for i, c in enumerate(chunks[:2]):
        _drop(spark, land, "punches", i, c)
    run_attendance_stream(spark, tiny, source_dir=land, glob="punches-*.parquet", out=out, max_files_per_trigger=1)
    for i, c in enumerate(chunks[2:], start=2):
        _drop(spark, land, "punches", i, c)
    run_attendance_stream(spark, tiny, source_dir=land, glob="punches-*.parquet", out=out, max_files_per_trigger=1)
    restarted = sorted(tuple(r) for r in recorded_rows(spark, out).collect())
    status = sorted(tuple(r) for r in live_status(spark, out).collect())

    once = tempfile.mkdtemp(prefix="run-") + "/stream"
    run_attendance_stream(spark, tiny, source_dir=land, glob="punches-*.parquet", out=once)
    assert restarted == sorted(tuple(r) for r in recorded_rows(spark, once).collect())
    assert status == sorted(tuple(r) for r in live_status(spark, once).collect())
    ids = [r[0] for r in restarted]
    assert len(ids) == len(set(ids))


def test_audit_stream_restart_has_no_duplicates(spark, tiny):
    land, chunks = _landing(spark, tiny, "login_attempts", 3)
    out = tempfile.mkdtemp(prefix="run-") + "/audit"
    _drop(spark, land, "login_attempts", 0, chunks[0])
    stream_audit_log(spark, tiny, source_dir=land, glob="login_attempts-*.parquet", out=out)
    for i, c in enumerate(chunks[1:], start=1):
        _drop(spark, land, "login_attempts", i, c)
    got = stream_audit_log(spark, tiny, source_dir=land, glob="login_attempts-*.parquet", out=out,
                           max_files_per_trigger=1)
    total = spark.read.parquet(f"{tiny}/login_attempts.parquet").select("id").distinct().count()
    assert got.count() == total == got.select("id").distinct().count()


def _subset(spark, tiny, days):
    """A table folder whose punch batch holds only the first ``days`` arrival dates."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("employees", "holidays", "attendance"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    p = spark.read.parquet(f"{tiny}/punches.parquet")
    first = [r[0] for r in p.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").limit(days).collect()]
    p.where(F.to_date("received_at").isin(first)).write.parquet(f"{folder}/punches.parquet")
    return folder
