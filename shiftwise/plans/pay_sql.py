"""DuckDB SQL stating what the pay jobs return, over tables registered as views.

Written in a different form from the Spark plans: clock-outs find their clock-in
with a correlated subquery, pending clock-ins with a running maximum, and totals
with plain GROUP BY, so a shared mistake is unlikely.
"""

from __future__ import annotations


def _rates() -> str:
    # The three contribution rates by exact name, defaults 3, 8 and 12 percent.
    return """rates AS (
  SELECT
    COALESCE(arg_max(setting_value, id) FILTER (WHERE setting_name = 'etf_rate'), 3.00) AS etf_rate,
    COALESCE(arg_max(setting_value, id) FILTER (WHERE setting_name = 'epf_employee_rate'), 8.00) AS epf_employee_rate,
    COALESCE(arg_max(setting_value, id) FILTER (WHERE setting_name = 'epf_employer_rate'), 12.00) AS epf_employer_rate
  FROM settings
)"""


def _hours4(seconds: str) -> str:
    # seconds / 3600 rounded half up to 4 places, exact.
    return f"CAST((COALESCE({seconds}, 0) * 10000 + 1800) // 3600 AS DECIMAL(20,0)) * 0.0001"


def _pay_cte(lo: str, hi: str, with_payouts: bool, advances: str = "advance_payments",
             attendance: str = "attendance") -> str:
    payout_cte = (
        """,
pay AS (SELECT employee_id, SUM(amount) AS payout FROM payouts WHERE status = 'completed' GROUP BY employee_id)"""
        if with_payouts
        else ""
    )
    payout_join = "LEFT JOIN pay p ON p.employee_id = e.id" if with_payouts else ""
    payout_col = "COALESCE(p.payout, 0)" if with_payouts else "0"
    return f"""{_rates()},
per AS (
  SELECT * FROM {attendance}
  WHERE ts >= TIMESTAMP '{lo}' AND ts < TIMESTAMP '{hi}' AND employee_id IS NOT NULL
),
reg AS (
  SELECT o.employee_id,
         SUM((epoch_us(o.ts) - epoch_us((SELECT max(i.ts) FROM {attendance} i
                                          WHERE i.employee_id = o.employee_id AND i.action = 'in' AND i.ts < o.ts)))
             // 1000000) AS secs
  FROM per o
  WHERE o.action = 'out' AND o.is_holiday = false AND o.is_sunday = false
  GROUP BY o.employee_id
),
stored AS (
  SELECT employee_id, SUM(overtime_hours) AS ot, SUM(holiday_hours) AS hol,
         max(CASE WHEN action = 'in' THEN ts END) AS last_clock_in,
         max(CASE WHEN action = 'out' THEN ts END) AS last_clock_out
  FROM per GROUP BY employee_id
),
adv AS (SELECT employee_id, SUM(amount) AS advance FROM {advances} WHERE status = 'approved' GROUP BY employee_id){payout_cte},
base AS (
  SELECT e.id AS employee_id, e.name, e.hourly_rate, e.start_time, e.end_time, e.ot_rate, e.holiday_rate, e.tax_rate,
         CAST({_hours4('r.secs')} AS DECIMAL(12,4)) AS regular_hours,
         CAST(COALESCE(s.ot, 0) AS DECIMAL(12,2)) AS overtime_hours,
         CAST(COALESCE(s.hol, 0) AS DECIMAL(12,2)) AS holiday_hours,
         s.last_clock_in, s.last_clock_out,
         CAST(COALESCE(a.advance, 0) AS DECIMAL(20,2)) AS advance,
         CAST({payout_col} AS DECIMAL(20,2)) AS payout
  FROM employees e
  LEFT JOIN reg r ON r.employee_id = e.id
  LEFT JOIN stored s ON s.employee_id = e.id
  LEFT JOIN adv a ON a.employee_id = e.id
  {payout_join}
  WHERE e.role = 'employee'
),
g AS (
  SELECT b.*, rates.*,
         CAST(COALESCE(b.hourly_rate, 0) AS DECIMAL(12,2))
           * CAST(b.regular_hours + b.overtime_hours * COALESCE(b.ot_rate, 0)
                  + b.holiday_hours * COALESCE(b.holiday_rate, 0) AS DECIMAL(18,4)) AS gross_x
  FROM base b CROSS JOIN rates
),
x AS (
  SELECT g.*,
         gross_x * epf_employee_rate * 0.01 AS epf_employee_x,
         gross_x * epf_employer_rate * 0.01 AS epf_employer_x,
         gross_x * etf_rate * 0.01 AS etf_employer_x,
         gross_x * COALESCE(tax_rate, 0) * 0.01 AS tax_x
  FROM g
)"""


def _money(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DECIMAL(20,2))"


def payroll_register_sql(lo: str = "2025-11-20 00:00:00", hi: str = "2025-12-21 00:00:00",
                         attendance: str = "attendance") -> str:
    return f"""WITH {_pay_cte(lo, hi, True, attendance=attendance)}
SELECT employee_id, name, hourly_rate, start_time, end_time, ot_rate, holiday_rate, tax_rate,
       regular_hours, overtime_hours, holiday_hours, last_clock_in, last_clock_out,
       {_money('gross_x')} AS gross, {_money('epf_employee_x')} AS epf_employee,
       {_money('epf_employer_x')} AS epf_employer, {_money('etf_employer_x')} AS etf_employer,
       {_money('tax_x')} AS tax, advance, payout,
       {_money('gross_x - epf_employee_x - tax_x - advance - payout')} AS net
FROM x"""


PAYROLL_REGISTER_SQL = payroll_register_sql()

EMPLOYER_COST_SUMMARY_SQL = f"""WITH r AS ({PAYROLL_REGISTER_SQL})
SELECT count(*) AS employees,
       CAST(COALESCE(SUM(gross), 0) AS DECIMAL(22,2)) AS gross,
       CAST(COALESCE(SUM(epf_employee), 0) AS DECIMAL(22,2)) AS epf_employee,
       CAST(COALESCE(SUM(epf_employer), 0) AS DECIMAL(22,2)) AS epf_employer,
       CAST(COALESCE(SUM(etf_employer), 0) AS DECIMAL(22,2)) AS etf_employer,
       CAST(COALESCE(SUM(tax), 0) AS DECIMAL(22,2)) AS tax,
       CAST(COALESCE(SUM(advance), 0) AS DECIMAL(22,2)) AS advance,
       CAST(COALESCE(SUM(payout), 0) AS DECIMAL(22,2)) AS payout,
       CAST(COALESCE(SUM(net), 0) AS DECIMAL(22,2)) AS net,
       CAST(COALESCE(SUM(gross + epf_employer + etf_employer), 0) AS DECIMAL(22,2)) AS employer_cost
FROM r"""

PAYSLIPS_SQL = f"""WITH {_pay_cte('2025-12-01 00:00:00', '2025-12-21 00:00:00', False)}
SELECT employee_id, regular_hours, overtime_hours, holiday_hours,
       {_money('gross_x')} AS gross, {_money('epf_employee_x')} AS epf_employee,
       {_money('epf_employer_x')} AS epf_employer, {_money('etf_employer_x')} AS etf_employer,
       {_money('tax_x')} AS tax, advance,
       {_money('gross_x - epf_employee_x - tax_x - advance')} AS net,
       CAST(ROUND(LEAST(100, (regular_hours + overtime_hours + holiday_hours) * 0.625), 4) AS DECIMAL(9,4))
         AS progress_pct
FROM x"""

# Payout decisions against the trailing-month net before payouts (as of 2025-12-20).
AUTHORIZE_PAYOUTS_SQL = f"""WITH {_pay_cte('2025-11-20 00:00:00', '2025-12-21 00:00:00', False)},
lim AS (SELECT employee_id, gross_x - epf_employee_x - tax_x - advance AS limit_x FROM x)
SELECT q.request_id, q.employee_id, q.amount,
       CASE WHEN q.amount IS NULL OR q.amount <= 0 THEN 'invalid_amount'
            WHEN lim.limit_x IS NULL THEN 'unknown_employee'
            WHEN CAST(q.amount AS DECIMAL(38,10)) > lim.limit_x THEN 'exceeds_net'
            ELSE 'accepted' END AS decision,
       {_money('lim.limit_x')} AS limit_net
FROM payout_requests q LEFT JOIN lim ON lim.employee_id = q.employee_id"""

OVERPAID_EMPLOYEES_SQL = f"""WITH {_pay_cte('2025-11-20 00:00:00', '2025-12-21 00:00:00', False)},
lim AS (SELECT employee_id, gross_x - epf_employee_x - tax_x - advance AS limit_x FROM x),
paid AS (
  SELECT employee_id, SUM(amount) AS paid FROM payouts
  WHERE status IN ('pending', 'completed')
    AND payout_date >= TIMESTAMP '2025-11-20 00:00:00' AND payout_date < TIMESTAMP '2025-12-21 00:00:00'
  GROUP BY employee_id
)
SELECT lim.employee_id, {_money('paid.paid')} AS period_payouts, {_money('lim.limit_x')} AS limit_net,
       {_money('paid.paid - lim.limit_x')} AS excess
FROM lim JOIN paid ON paid.employee_id = lim.employee_id
WHERE paid.paid > lim.limit_x"""

SETTLE_ADVANCES_SQL = f"""WITH {_pay_cte('2025-12-01 00:00:00', '2025-12-21 00:00:00', False)},
settled AS (SELECT employee_id FROM x WHERE advance > 0 AND gross_x - epf_employee_x - tax_x - advance >= advance)
SELECT a.id, a.employee_id, a.amount, a.request_date,
       CASE WHEN a.status = 'approved' AND a.employee_id IN (SELECT employee_id FROM settled) THEN 'deducted'
            ELSE a.status END AS status
FROM advance_payments a"""

# Running statement from 2025-12-01 00:00 to 2025-12-31 00:00 inclusive.
RUNNING_STATEMENT_SQL = f"""WITH {_rates()},
rows AS (
  SELECT a.* FROM attendance a JOIN employees e ON e.id = a.employee_id
  WHERE a.ts >= TIMESTAMP '2025-12-01 00:00:00' AND a.ts <= TIMESTAMP '2025-12-31 00:00:00'
),
prev AS (
  SELECT m.*,
         (SELECT p.action FROM rows p WHERE p.employee_id = m.employee_id AND p.action IN ('in', 'out')
            AND (p.ts < m.ts OR (p.ts = m.ts AND p.id < m.id)) ORDER BY p.ts DESC, p.id DESC LIMIT 1) AS prev_action,
         (SELECT p.ts FROM rows p WHERE p.employee_id = m.employee_id AND p.action IN ('in', 'out')
            AND (p.ts < m.ts OR (p.ts = m.ts AND p.id < m.id)) ORDER BY p.ts DESC, p.id DESC LIMIT 1) AS prev_ts
  FROM rows m
),
steps AS (
  SELECT p.*,
         CASE WHEN action = 'out' AND prev_action = 'in' AND NOT COALESCE(is_holiday, false)
                   AND NOT COALESCE(is_sunday, false)
              THEN (epoch_us(ts) - epoch_us(prev_ts)) // 1000000 ELSE 0 END AS reg_s
  FROM prev p
),
run AS (
  SELECT employee_id, id AS attendance_id, ts, action, overtime_hours AS row_overtime_hours,
         holiday_hours AS row_holiday_hours, is_holiday, is_sunday,
         SUM(reg_s) OVER w AS reg_s, SUM(COALESCE(overtime_hours, 0)) OVER w AS ot,
         SUM(COALESCE(holiday_hours, 0)) OVER w AS hol
  FROM steps
  WINDOW w AS (PARTITION BY employee_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
adv AS (
  SELECT employee_id, SUM(amount) AS advance FROM advance_payments
  WHERE status = 'approved' AND request_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
  GROUP BY employee_id
),
base AS (
  SELECT e.id AS employee_id, run.attendance_id, run.ts, run.action, run.row_overtime_hours, run.row_holiday_hours,
         run.is_holiday, run.is_sunday,
         CAST({_hours4('run.reg_s')} AS DECIMAL(12,4)) AS regular_hours,
         CAST(COALESCE(run.ot, 0) AS DECIMAL(12,2)) AS overtime_hours,
         CAST(COALESCE(run.hol, 0) AS DECIMAL(12,2)) AS holiday_hours,
         CAST(COALESCE(adv.advance, 0) AS DECIMAL(20,2)) AS advance,
         e.hourly_rate, e.ot_rate, e.holiday_rate, e.tax_rate
  FROM employees e LEFT JOIN run ON run.employee_id = e.id LEFT JOIN adv ON adv.employee_id = e.id
),
g AS (
  SELECT b.*, rates.*,
         CAST(COALESCE(b.hourly_rate, 0) AS DECIMAL(12,2))
           * CAST(b.regular_hours + b.overtime_hours * COALESCE(b.ot_rate, 0)
                  + b.holiday_hours * COALESCE(b.holiday_rate, 0) AS DECIMAL(18,4)) AS gross_x
  FROM base b CROSS JOIN rates
),
x AS (
  SELECT g.*, gross_x * epf_employee_rate * 0.01 AS epf_employee_x, gross_x * epf_employer_rate * 0.01 AS epf_employer_x,
         gross_x * etf_rate * 0.01 AS etf_employer_x, gross_x * COALESCE(tax_rate, 0) * 0.01 AS tax_x
  FROM g
)
SELECT employee_id, attendance_id, ts, action, row_overtime_hours, row_holiday_hours, is_holiday, is_sunday,
       regular_hours, overtime_hours, holiday_hours, advance AS total_advance,
       {_money('gross_x')} AS gross, {_money('epf_employee_x')} AS epf_employee,
       {_money('epf_employer_x')} AS epf_employer, {_money('etf_employer_x')} AS etf_employer,
       {_money('tax_x')} AS tax, {_money('gross_x - epf_employee_x - tax_x - advance')} AS net
FROM x"""


def _close_month(month_end: str, lo: str, hi: str, advances: str) -> str:
    return f"""(WITH {_pay_cte(lo, hi, False, advances=advances)}
  SELECT DATE '{month_end}' AS month_end, employee_id, advance, {_money('gross_x - epf_employee_x - tax_x - advance')} AS net,
         advance > 0 AND gross_x - epf_employee_x - tax_x - advance >= advance AS settled
  FROM x)"""


# Month ends 2025-11-30 and 2025-12-31: payslips, then settlement carried into the next month.
MONTHLY_CLOSE_SEQUENCE_SQL = f"""
WITH nov AS {_close_month('2025-11-30', '2025-11-01 00:00:00', '2025-12-01 00:00:00', 'advance_payments')},
advances_dec AS (
  SELECT a.id, a.employee_id, a.amount, a.request_date,
         CASE WHEN a.status = 'approved' AND a.employee_id IN (SELECT employee_id FROM nov WHERE settled)
              THEN 'deducted' ELSE a.status END AS status
  FROM advance_payments a
),
dec AS {_close_month('2025-12-31', '2025-12-01 00:00:00', '2026-01-01 00:00:00', 'advances_dec')}
SELECT * FROM nov UNION ALL SELECT * FROM dec
"""
