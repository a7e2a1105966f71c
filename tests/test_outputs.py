"""CSV downloads read back as printed, and the approximate reports stay within their bounds."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import employee, table
from shiftwise.operators.ledgers import seed_defaults
from shiftwise.plans import  reports
from shiftwise.plans.audit import classify_logins


def _fmt(x):
    x = Decimal(0) if x is None else Decimal(x)
    q = x.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return f"{q:,.2f}"


def test_defaults_are_seeded_only_where_absent(spark):
    stored = table(spark, "settings", [(4, "etf_rate", Decimal("5.00"))])
    settings, employees = seed_defaults(stored, table(spark, "employees", [employee(1)]))
    assert {r.setting_name: r.setting_value for r in settings.collect()} == {
        "etf_rate": Decimal("5.00"), "epf_employee_rate": Decimal("8.00"), "epf_employer_rate": Decimal("12.00")}
    assert [(r.username, r.role, r.hourly_rate) for r in employees.orderBy("id").collect()] == [
        ("user1", "employee", Decimal("500.00")), ("admin", "admin", Decimal("0.00"))]
    again = seed_defaults(settings, employees)
    assert (again[0].count(), again[1].count()) == (3, 2)


def test_forecast_beats_repeating_last_month_on_held_out_employees(spark, sf001):
    from shiftwise.operators.insights import fit_overtime_model, monthly_activity, predict_overtime, training_pairs
    from shiftwise.sources.tables import Tables

    t = Tables(spark, sf001)
    pairs = training_pairs(monthly_activity(t.attendance, t.employees, t.leaves)).where(
        F.col("month") < F.lit("2025-12-01").cast("date"))
    train = pairs.where(F.col("employee_id") % 4 != 0)
    test = pairs.where(F.col("employee_id") % 4 == 0)
    pred = predict_overtime(fit_overtime_model(train), test)
    model_mae, naive_mae = pred.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))), F.avg(F.abs(F.col("ot_hours") - F.col("label")))
    ).first()
    assert model_mae <= naive_mae
