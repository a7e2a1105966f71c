"""A period's office work in order: every step reads the tables as the earlier ones left them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.numbers import money, zero
from shiftwise.plans import ingest, ledgers, payroll
from shiftwise.session import run_dir
from shiftwise.sources.tables import Tables, folder_list


def period_steps(as_of) -> list[tuple[str, Callable[..., DataFrame]]]:
    """The jobs of a period and the names of their folders."""
    return [
        ("attendance", ingest.record_attendance),
        ("leave_status", ledgers.set_leave_status),
        ("advance_status", ledgers.set_advance_status),
        ("payout_status", ledgers.confirm_payouts),
        ("leaves", ledgers.submit_leaves),
        ("advances", ledgers.submit_advances),
        ("payouts", partial(payroll.authorize_payouts, as_of=as_of)),
        ("settlement", partial(ledgers.settle_advances, as_of=as_of)),
    ]


def office_period_run(spark: SparkSession, data_dir: str, as_of="2026-02-15", out: str | None = None) -> DataFrame:
    """Work off punches, status changes, requests and payouts; report pay and open items.

    Each step keeps its new tables, and what it refused with the reason, in a folder of its own
    under ``out``.  Later jobs see the result when given these folders, last step first, and then
    ``data_dir``.
    """
    out = out or run_dir(spark, "office_period_run")
    folders = folder_list(data_dir)
    for name, step in period_steps(as_of):
        step(spark, folders, out=f"{out}/{name}")
        folders = [f"{out}/{name}", *folders]
    return pay_and_open_items(spark, folders, as_of)


def pay_and_open_items(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """Each employee's register figures with pending leaves, advances and payouts."""
    t = Tables(spark, data_dir)
    register = payroll.payroll_register(spark, data_dir, as_of)

    def pending(table: DataFrame, value: Column) -> DataFrame:
        return table.where(F.col("status") == "pending").groupBy("employee_id").agg(value)

    return (
        register.select("employee_id", "gross", "advance", "payout", "net")
        .join(pending(t.leaves, F.count(F.lit(1)).alias("pending_leaves")), "employee_id", "left")
        .join(pending(t.advance_payments, F.sum("amount").alias("pending_advance")), "employee_id", "left")
        .join(pending(t.payouts, F.sum("amount").alias("pending_payout")), "employee_id", "left")
        .withColumns({
            "pending_leaves": F.coalesce("pending_leaves", F.lit(0)),
            "pending_advance": money(zero(F.col("pending_advance"))),
            "pending_payout": money(zero(F.col("pending_payout"))),
        })
    )
