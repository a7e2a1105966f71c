"""Login audit, failed-login alerts, payout decisions and ledger status changes as streams.

The audit log, payouts and ledgers change by published changes, one for each micro-batch:
later jobs see them when given the stream's folder (see ``sources.tables``), and a replayed
micro-batch adds nothing.  Redelivered input is removed by its id.

Alerts keep tables of their own.  Each micro-batch writes only partitions tagged with its
epoch, with dynamic partition overwrite, so a replayed epoch replaces its own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise.functions.numbers import MONEY
from shiftwise.operators import ledgers as m
from shiftwise.operators.logins import classify_logins
from shiftwise.session import committed, path_exists, run_dir
from shiftwise.sources.schemas import schema
from shiftwise.sources.sinks import read_table, write_replace
from shiftwise.sources.tables import Tables, appended_path, finished_changes, folder_list, replaced_path
from shiftwise.streaming.common import file_stream, publishing, read_changes, run_available, unseen

AUDIT_COLUMNS = ["id", "username", "ts", "role", "status", "ip_address"]
FAILURES = (
    "id bigint, ip_address string, login string, window_start timestamp_ntz, window_end timestamp_ntz, win_date date"
)
ALERTS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, ip_address string, failures bigint, distinct_logins bigint"
)
WINNERS = StructType().add("table_name", "string").add("id", "long").add("request_id", "long").add("status", "string")
DECISIONS = StructType().add("request_id", "long").add("employee_id", "long").add("amount", "double").add("decision", "string").add(
    "limit_net", MONEY).add("ts", "timestamp_ntz")


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as this epoch's partitions of the table at ``path`` (replacing only them)."""
    (
        df.withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "epoch")
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table at ``path`` with the given columns and ``epoch``; empty until an epoch wrote rows."""
    columns = StructType.fromDDL(f"{columns}, epoch int")
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)


def new_only(batch: DataFrame, written: DataFrame, epoch: int, key: str, part: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier epoch wrote.

    Only partitions with the batch's own dates are read; a batch spans few of them.
    """
    batch = batch.dropDuplicates([key])
    dates = [r[0] for r in batch.select(part).distinct().collect()]
    nearby = written.where((F.col("epoch") < epoch) & F.col(part).isin(dates)).select(key)
    return batch.join(nearby, key, "left_anti")


# ---------------------------------------------------------------- audit log

def stream_audit_log(spark: SparkSession, data_dir: str, source_dir: str | None = None, glob: str | None = None,
                     out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify login attempts as they arrive and append them to the audit log.

    A redelivered attempt id adds no second row, also after a restart.
    """
    out = out or run_dir(spark, "stream_audit_log")
    t = Tables(spark, data_dir)
    log = appended_path("", "audit_logs").strip("/")

    def write(batch: DataFrame, epoch: int, change: str) -> None:
        new = unseen(batch.dropDuplicates(["id"]), read_changes(spark, out, schema("audit_logs"), log, before=epoch))
        write_replace(classify_logins(new, t.employees).select(*AUDIT_COLUMNS), f"{change}/{log}")

    run_available(file_stream(spark, source_dir or data_dir, "login_attempts", glob, max_files_per_trigger),
                  publishing(spark, out, write), f"{out}/_checkpoint")
    return read_changes(spark, out, schema("audit_logs"), log).select(*AUDIT_COLUMNS)


# ---------------------------------------------------------------- failed-login alerts

def stream_failed_login_alerts(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                               glob: str | None = None, out: str | None = None,
                               max_files_per_trigger: int | None = None, min_failures: int = 10) -> DataFrame:
    """Alert on source addresses with at least ``min_failures`` failed logins in a ten-minute window.

    Windows are aligned to whole hours.  Failures are kept (partitioned by window
    date); each epoch recounts only the windows its new failures touch and writes
    their alerts, so late attempts still count and alerts appear as windows fill.
    """
    out = out or run_dir(spark, "stream_failed_login_alerts")
    t = Tables(spark, data_dir)
    failures = f"{out}/failures"
    alerts = f"{out}/alerts"

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = classify_logins(batch, t.employees).where(
            (F.col("status") == "failure") & F.col("ip_address").isNotNull()
        )
        w = F.window("ts", "10 minutes")
        rows = rows.select(
            "id", "ip_address", F.lower("username").alias("login"),
            w.start.alias("window_start"), w.end.alias("window_end"),
        ).withColumn("win_date", F.to_date("window_start"))
        fresh = new_only(rows, read_epochs(spark, failures, FAILURES), epoch, "id", "win_date")
        write_epoch(fresh, failures, epoch, ("win_date",))
        written = read_epochs(spark, failures, FAILURES)
        touched = written.where(F.col("epoch") == epoch).select("win_date", "window_start", "ip_address").distinct()
        dates = [r[0] for r in touched.select("win_date").distinct().collect()]
        everything = written.where((F.col("epoch") <= epoch) & F.col("win_date").isin(dates))
        counts = (
            everything.join(touched, ["win_date", "window_start", "ip_address"], "left_semi")
            .groupBy("window_start", "window_end", "ip_address")
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("login").alias("distinct_logins"))
            .where(F.col("failures") >= min_failures)
        )
        write_epoch(counts, alerts, epoch)

    run_available(file_stream(spark, source_dir or data_dir, "login_attempts", glob, max_files_per_trigger),
                  handle, f"{out}/_checkpoint")
    return latest_alerts(spark, alerts)


def latest_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Each (window, address) alert as last recounted."""
    cols = ["window_start", "window_end", "ip_address", "failures", "distinct_logins"]
    rows = read_epochs(spark, alerts, ALERTS)
    last = rows.groupBy("window_start", "ip_address").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["window_start", "ip_address", "epoch"]).select(*cols)


# ---------------------------------------------------------------- payout decisions

def stream_payout_authorization(spark: SparkSession, data_dir: str, as_of="2025-12-20",
                                source_dir: str | None = None, glob: str | None = None,
                                out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide payout requests as they arrive; accepted ones become pending payouts.

    The limit of every request is the trailing-month net at ``as_of`` before
    payouts; it is computed once into a table before the stream starts, so
    arrival order never changes a decision.  New payout ids are the stored
    maximum plus the request id, stable across replays.
    """
    from shiftwise.plans.payroll import payout_limits

    out = out or run_dir(spark, "stream_payout_authorization")
    t = Tables(spark, data_dir)
    if not committed(spark, f"{out}/limits"):
        write_replace(payout_limits(t, as_of), f"{out}/limits")

    def write(batch: DataFrame, epoch: int, change: str) -> None:
        new = unseen(batch.dropDuplicates(["request_id"]), read_changes(spark, out, DECISIONS, "decisions", before=epoch), "request_id")
        decided = m.decide_payout_requests(new, read_table(spark, f"{out}/limits"))
        write_replace(decided.select(*(F.col(f.name).cast(f.dataType) for f in DECISIONS)), f"{change}/decisions")
        decided = spark.read.schema(DECISIONS).parquet(f"{change}/decisions")
        write_replace(m.accepted_payouts(decided, t.payouts), appended_path(change, "payouts"))

    run_available(file_stream(spark, source_dir or data_dir, "payout_requests", glob, max_files_per_trigger),
                  publishing(spark, out, write), f"{out}/_checkpoint")
    return read_changes(spark, out, DECISIONS, "decisions").select("request_id", "employee_id", "amount", "decision", "limit_net")


# ---------------------------------------------------------------- ledger status changes

LEDGER_TARGETS = {
    "leave": ("leaves", ("pending", "approved", "rejected")),
    "advance": ("advance_payments", ("pending", "approved", "deducted")),
    "payout": ("payouts", ("completed",)),
}


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with an allowed status for their target, as (table_name, id, request_id, status)."""
    cond = None
    table = None
    for target, (name, statuses) in LEDGER_TARGETS.items():
        c = (F.col("target") == target) & F.col("status").isin(*statuses)
        cond = c if cond is None else cond | c
        table = F.when(F.col("target") == target, F.lit(name)) if table is None else table.when(
            F.col("target") == target, F.lit(name))
    return changes.where(cond).select(
        table.alias("table_name"), F.col("target_id").alias("id"), "request_id", "status")


def stream_ledger_status_updates(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                                 glob: str | None = None, out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply leave, advance and payout status changes from a stream to the three ledgers.

    Each micro-batch finds the winning change of every ledger row it touches (the valid change with the
    greatest request id so far, whatever the arrival order) and publishes these rows with their new
    status in place of the stored ones.  Refused changes are listed beside them.  Returns
    (table_name, id, status) of all ledger rows as later jobs see them.
    """
    out = out or run_dir(spark, "stream_ledger_status_updates")
    t = Tables(spark, data_dir)

    def write(batch: DataFrame, epoch: int, change: str) -> None:
        batch = batch.dropDuplicates(["request_id"])
        valid = valid_changes(batch)
        write_replace(batch.join(valid.select("request_id"), "request_id", "left_anti"), f"{change}/refused_changes")
        old = read_changes(spark, out, WINNERS, "winners", before=epoch)
        touched = valid.select("table_name", "id").distinct()
        pool = valid.unionByName(old.join(touched, ["table_name", "id"], "left_semi"))
        best = pool.groupBy("table_name", "id").agg(
            F.max("request_id").alias("request_id"), F.max_by("status", "request_id").alias("status"))
        write_replace(best.select(*WINNERS.names), f"{change}/winners")
        best = spark.read.schema(WINNERS).parquet(f"{change}/winners")
        for name, _ in LEDGER_TARGETS.values():
            won = best.where(F.col("table_name") == name).select("id", F.col("status").alias("_won"))
            rows = getattr(t, name).join(won, "id")
            # A confirmation completes pending payouts only.
            moves = F.col("status") == "pending" if name == "payouts" else F.lit(True)
            rows = rows.withColumn("status", F.when(moves, F.col("_won")).otherwise(F.col("status"))).drop("_won")
            write_replace(rows.withColumn("version", F.lit(epoch).cast("long")), replaced_path(change, name))

    run_available(file_stream(spark, source_dir or data_dir, "status_changes", glob, max_files_per_trigger),
                  publishing(spark, out, write), f"{out}/_checkpoint")
    after = Tables(spark, [*([out] if finished_changes(spark, out) else []), *folder_list(data_dir)])
    ledgers = [getattr(after, name).select(F.lit(name).alias("table_name"), "id", "status") for name, _ in LEDGER_TARGETS.values()]
    return reduce(DataFrame.unionByName, ledgers)
