"""Jobs see what earlier jobs changed, and personal reports equal single statements."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import employee, empty, holidays, settings, table
from shiftwise.plans import ledgers, reports
from shiftwise.session import mark_complete, run_dir
from shiftwise.sources.tables import Tables, change_path, replaced_path, table_path
from shiftwise.streaming.ledgers import stream_audit_log, stream_ledger_status_updates, stream_payout_authorization


def _folder(spark, **tables):
    """A table folder with the given tables and empty ones for the rest."""
    folder = run_dir(spark, "changes-test")
    names = ["employees", "attendance", "holidays", "settings", "leaves", "advance_payments", "payouts", "punches",
             "staff_requests", "status_changes", "payout_requests"]
    for name in names:
        (tables.get(name) or empty(spark, name)).write.parquet(table_path(folder, name))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_later_jobs_see_streamed_ledger_changes(spark, tiny):
    out = run_dir(spark, "status-test")
    stream_ledger_status_updates(spark, tiny, out=out)
    after = [out, tiny]
    assert _rows(Tables(spark, after).leaves) == _rows(ledgers.set_leave_status(spark, tiny))
    assert _rows(Tables(spark, after).payouts) == _rows(ledgers.confirm_payouts(spark, tiny))
    changed = ledgers.set_advance_status(spark, tiny)
    assert _rows(changed) != _rows(Tables(spark, tiny).advance_payments)
    assert _rows(reports.advance_register(spark, after).select("id", "status")) == _rows(
        changed.join(Tables(spark, tiny).employees.select(F.col("id").alias("employee_id")), "employee_id").select("id", "status"))


def test_later_jobs_see_streamed_logins_and_payouts(spark, tiny):
    out = run_dir(spark, "logins-test")
    assert _rows(stream_audit_log(spark, tiny, out=out)) == _rows(Tables(spark, [out, tiny]).audit_logs)
    out = run_dir(spark, "payouts-test")
    accepted = stream_payout_authorization(spark, tiny, out=out).where("decision = 'accepted'").count()
    assert Tables(spark, [out, tiny]).payouts.count() == Tables(spark, tiny).payouts.count() + accepted


def test_closed_months_stay_closed(spark, tiny):
    out = run_dir(spark, "close-test")
    settled = ledgers.monthly_close_sequence(spark, tiny, out=out).where("settled").count()
    deducted = [Tables(spark, folders).advance_payments.where("status = 'deducted'").count() for folders in (tiny, [out, tiny])]
    assert settled > 0 and deducted[1] > deducted[0]
    assert ledgers.monthly_close_sequence(spark, [out, tiny]).where("settled").count() == 0


def test_newest_change_of_a_row_counts(spark):
    folder, out, later = _folder(spark, settings=settings(spark)), run_dir(spark, "rows-test"), run_dir(spark, "rows-test")

    def write(change, value, version):
        rows = Tables(spark, folder).settings.where("id = 1").withColumns(
            {"setting_value": F.lit(value).cast("decimal(5,2)"), "version": F.lit(version).cast("long")})
        rows.write.parquet(replaced_path(change, "settings"))
        mark_complete(spark, change)

    def value(*changes):
        return Tables(spark, [*changes, folder]).settings.where("id = 1").first().setting_value

    write(change_path(out, 0), 5, 0)
    write(change_path(out, 1), 6, 1)
    write(later, 7, 0)
    assert (value(out), value(later, out), value(out, later)) == (6, 7, 6)
    assert Tables(spark, [later, out, folder]).settings.count() == Tables(spark, folder).settings.count()
