"""DuckDB SQL stating what the report, ledger and audit jobs return.

Tables are registered as views under their names.  Default parameters are the
jobs' defaults.
"""

from __future__ import annotations

# Characters escaped as &#N; in submitted text: the five specials, then controls below U+0020.
ESCAPED_CODES = [38, 34, 39, 60, 62] + list(range(32))


def escape_sql(expr: str) -> str:
    """Nested replace() that escapes ``expr`` like the submission filter; '&' goes first."""
    out = expr
    for code in ESCAPED_CODES:
        out = f"replace({out}, chr({code}), '&#{code};')"
    return out


SHIFT_PAIRS_SQL = """
SELECT o.id AS out_id, o.employee_id,
       (SELECT max(i.id) FROM attendance i
         WHERE i.employee_id = o.employee_id AND i.action = 'in'
           AND i.ts = (SELECT max(j.ts) FROM attendance j
                        WHERE j.employee_id = o.employee_id AND j.action = 'in' AND j.ts < o.ts)) AS in_id,
       (SELECT max(j.ts) FROM attendance j
         WHERE j.employee_id = o.employee_id AND j.action = 'in' AND j.ts < o.ts) AS in_ts,
       o.ts AS out_ts,
       (epoch_us(o.ts) - epoch_us((SELECT max(j.ts) FROM attendance j
         WHERE j.employee_id = o.employee_id AND j.action = 'in' AND j.ts < o.ts))) // 1000000 AS duration_seconds,
       o.is_holiday, o.is_sunday
FROM attendance o
WHERE o.action = 'out' AND o.employee_id IS NOT NULL
"""

CLOCK_STATUS_SQL = """
SELECT employee_id,
       arg_max_null(action, (COALESCE(epoch_us(ts), -9223372036854775807), id)) AS last_action,
       max(ts) AS last_ts,
       max(CASE WHEN action = 'in' THEN ts END) AS last_in_ts
FROM attendance WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

DAILY_HOURS_SQL = f"""
WITH p AS ({SHIFT_PAIRS_SQL}),
o AS (SELECT p.*, a.overtime_hours, a.holiday_hours FROM p JOIN attendance a ON a.id = p.out_id)
SELECT employee_id, CAST(out_ts AS DATE) AS work_date, count(in_id) AS shifts,
       CAST(CAST((COALESCE(SUM(duration_seconds), 0) * 10000 + 1800) // 3600 AS DECIMAL(20,0)) * 0.0001
            AS DECIMAL(12,4)) AS paired_hours,
       CAST(SUM(COALESCE(overtime_hours, 0)) AS DECIMAL(12,2)) AS overtime_hours,
       CAST(SUM(COALESCE(holiday_hours, 0)) AS DECIMAL(12,2)) AS holiday_hours
FROM o WHERE out_ts IS NOT NULL GROUP BY employee_id, CAST(out_ts AS DATE)
"""

OPEN_SHIFTS_SQL = """
WITH r AS (SELECT * FROM attendance WHERE ts <= TIMESTAMP '2026-01-01 00:00:00' AND employee_id IS NOT NULL),
l AS (SELECT employee_id, arg_max(id, (epoch_us(ts), id)) AS id FROM r GROUP BY employee_id)
SELECT r.employee_id, r.id AS in_id, r.ts AS in_ts,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(r.ts)) // 1000000 AS open_seconds
FROM l JOIN r ON r.id = l.id
WHERE r.action = 'in' AND r.ts < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 16 HOUR
"""

EMPLOYEE_PROFILES_SQL = """
SELECT id, username, name, hourly_rate, start_time, end_time, ot_rate, holiday_rate, tax_rate
FROM employees WHERE role = 'employee'
"""

ATTENDANCE_HISTORY_SQL = """
SELECT a.id, a.employee_id, e.name, a.ts, a.action, a.overtime_hours, a.holiday_hours, a.is_holiday, a.is_sunday,
       CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND a.latitude <> 0 AND a.longitude <> 0
            THEN 'Lat: ' || format('{:,.6f}', a.latitude) || ', Lng: ' || format('{:,.6f}', a.longitude)
            ELSE '-' END AS location,
       row_number() OVER (ORDER BY a.ts DESC, a.id DESC) AS rank
FROM attendance a JOIN employees e ON e.id = a.employee_id
WHERE a.ts >= TIMESTAMP '2025-12-01 00:00:00' AND a.ts <= TIMESTAMP '2025-12-07 23:59:59'
"""

LEAVE_REGISTER_SQL = """
SELECT l.id, l.employee_id, e.name, l.start_date, l.end_date, l.type, l.status,
       row_number() OVER (ORDER BY l.start_date DESC NULLS LAST, l.id DESC) AS rank
FROM leaves l JOIN employees e ON e.id = l.employee_id
"""

ADVANCE_REGISTER_SQL = """
SELECT a.id, a.employee_id, e.name, a.amount, a.request_date, a.status,
       row_number() OVER (ORDER BY a.request_date DESC NULLS LAST, a.id DESC) AS rank
FROM advance_payments a JOIN employees e ON e.id = a.employee_id
"""

PAYOUT_REGISTER_SQL = """
SELECT p.id, p.employee_id, e.name, p.amount, p.payout_date, p.status,
       row_number() OVER (ORDER BY p.payout_date DESC NULLS LAST, p.id DESC) AS rank
FROM payouts p JOIN employees e ON e.id = p.employee_id
"""

HOLIDAY_CALENDAR_SQL = """
SELECT id, holiday_date, description,
       row_number() OVER (ORDER BY holiday_date DESC NULLS LAST, id DESC) AS rank
FROM holidays
"""

RECENT_ATTENDANCE_SQL = """
SELECT * FROM (
  SELECT employee_id, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY ts DESC NULLS LAST, id DESC) AS INT)
           AS rank,
         id, ts, action, overtime_hours, holiday_hours, is_holiday, is_sunday, latitude, longitude
  FROM attendance WHERE employee_id IS NOT NULL) WHERE rank <= 10
"""

RECENT_LEAVES_SQL = """
SELECT * FROM (
  SELECT employee_id,
         CAST(row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC NULLS LAST, id DESC) AS INT) AS rank,
         id, start_date, end_date, type, status
  FROM leaves WHERE employee_id IS NOT NULL) WHERE rank <= 5
"""

RECENT_ADVANCES_SQL = """
SELECT * FROM (
  SELECT employee_id,
         CAST(row_number() OVER (PARTITION BY employee_id ORDER BY request_date DESC NULLS LAST, id DESC) AS INT)
           AS rank,
         id, amount, request_date, status
  FROM advance_payments WHERE employee_id IS NOT NULL) WHERE rank <= 5
"""

COMPANY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM employees WHERE role = 'employee') AS total_employees,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) FROM advance_payments WHERE status = 'approved')
         AS total_advances,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) FROM payouts WHERE status = 'completed')
         AS total_payouts
"""

_LEAVE_DATES = """
SELECT DISTINCT employee_id, COALESCE(type, 'paid') AS type, CAST(d AS DATE) AS leave_date
FROM leaves, generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE status = 'approved' AND employee_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_date <= end_date AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-12-01'
"""

LEAVE_DAYS_SQL = f"""
SELECT employee_id, type, count(*) AS days FROM ({_LEAVE_DATES})
WHERE leave_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY employee_id, type
"""

ABSENCE_DAYS_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS absence_date
  FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
)
SELECT e.id AS employee_id, days.absence_date
FROM employees e CROSS JOIN days
WHERE e.role = 'employee'
  AND NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = e.id AND CAST(a.ts AS DATE) = days.absence_date)
  AND NOT EXISTS (SELECT 1 FROM leaves l WHERE l.employee_id = e.id AND l.status = 'approved'
                  AND l.start_date IS NOT NULL AND l.end_date IS NOT NULL
                  AND days.absence_date BETWEEN l.start_date AND l.end_date)
"""

STALE_REQUESTS_SQL = """
SELECT * FROM (
  SELECT 'leaves' AS table_name, id, employee_id, start_date AS item_date,
         CAST(DATE '2026-02-15' - start_date AS INT) AS age_days FROM leaves WHERE status = 'pending'
  UNION ALL
  SELECT 'advance_payments', id, employee_id, request_date, CAST(DATE '2026-02-15' - request_date AS INT)
  FROM advance_payments WHERE status = 'pending'
  UNION ALL
  SELECT 'payouts', id, employee_id, CAST(payout_date AS DATE),
         CAST(DATE '2026-02-15' - CAST(payout_date AS DATE) AS INT) FROM payouts WHERE status = 'pending'
) WHERE item_date IS NOT NULL AND age_days > 14
"""

OVERTIME_RANKING_SQL = """
WITH t AS (
  SELECT e.id AS employee_id, CAST(COALESCE(SUM(a.overtime_hours), 0) AS DECIMAL(12,2)) AS overtime_hours
  FROM employees e LEFT JOIN attendance a ON a.employee_id = e.id
       AND a.ts >= TIMESTAMP '2025-11-20 00:00:00' AND a.ts < TIMESTAMP '2025-12-21 00:00:00'
  WHERE e.role = 'employee' GROUP BY e.id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY overtime_hours DESC, employee_id) AS INT) AS rank, employee_id, overtime_hours
  FROM t) WHERE rank <= 10
"""

HOLIDAY_WORK_REPORT_SQL = """
SELECT CAST(ts AS DATE) AS work_date,
       CAST(ts AS DATE) IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS listed,
       dayofweek(CAST(ts AS DATE)) = 0 AS is_sunday,
       count(DISTINCT employee_id) AS employees,
       CAST(COALESCE(SUM(holiday_hours), 0) AS DECIMAL(12,2)) AS holiday_hours
FROM attendance WHERE action = 'out' AND is_holiday AND ts IS NOT NULL
GROUP BY CAST(ts AS DATE)
"""

LEAVE_OVERLAPS_SQL = """
WITH l AS (
  SELECT * FROM leaves WHERE employee_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date AND status IS DISTINCT FROM 'rejected'
)
SELECT a.employee_id, a.id AS first_id, b.id AS second_id,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INT) AS overlap_days
FROM l a JOIN l b ON a.employee_id = b.employee_id AND a.id < b.id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

LATE_PUNCHES_SQL = """
SELECT DISTINCT id, employee_id, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) // 1000000 AS delay_seconds
FROM punches WHERE epoch_us(received_at) - epoch_us(ts) > CAST(3600 AS BIGINT) * 1000000
"""

GEOFENCE_VIOLATION_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT id, employee_id, latitude, longitude FROM punches
           WHERE employee_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
             AND latitude <> 0 AND longitude <> 0),
d AS (
  SELECT employee_id,
         6371.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS km
  FROM (SELECT employee_id,
               pow(sin(radians(28.532057998123193 - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(28.532057998123193))
                 * pow(sin(radians(77.26398598135316 - longitude) / 2), 2) AS a
        FROM p)
)
SELECT employee_id, count(*) AS located_punches, count(*) FILTER (WHERE km > 0.04) AS outside_punches,
       max(km) AS max_distance_km,
       CAST(count(*) FILTER (WHERE km > 0.04) AS DOUBLE) / count(*) AS outside_share
FROM d GROUP BY employee_id HAVING count(*) FILTER (WHERE km > 0.04) > 0
"""

DUPLICATE_PUNCHES_SQL = """
WITH dp AS (SELECT DISTINCT * FROM punches)
SELECT 'redelivered' AS kind, id, any_value(employee_id) AS employee_id, any_value(ts) AS ts, count(*) AS copies
FROM punches GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'double_tap', d.id, d.employee_id, d.ts, g.n
FROM dp d JOIN (SELECT employee_id, ts, action, count(*) AS n FROM dp
                WHERE employee_id IS NOT NULL AND action IS NOT NULL
                GROUP BY employee_id, ts, action HAVING count(*) > 1) g
  ON g.employee_id = d.employee_id AND g.ts = d.ts AND g.action = d.action
"""

CLASSIFY_LOGINS_SQL = f"""
WITH a AS (SELECT DISTINCT id, username, ts, password_ok, ip_address FROM login_attempts),
e AS (SELECT lower(username) AS login, arg_min(role, id) AS role FROM employees
      WHERE username IS NOT NULL GROUP BY lower(username)),
x AS (SELECT a.*, {escape_sql('a.username')} AS esc FROM a)
SELECT x.id, x.esc AS username, x.ts,
       CASE WHEN e.login IS NOT NULL THEN e.role ELSE 'unknown' END AS role,
       CASE WHEN e.login IS NOT NULL AND x.password_ok THEN 'success' ELSE 'failure' END AS status,
       x.ip_address
FROM x LEFT JOIN e ON e.login = lower(x.esc)
"""

AUDIT_TRAIL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ts DESC, id DESC) AS rank FROM ({CLASSIFY_LOGINS_SQL})
"""

LOGIN_FAILURE_SUMMARY_SQL = f"""
SELECT lower(username) AS login, any_value(role) AS role, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failure') AS failures, count(DISTINCT ip_address) AS distinct_ips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLASSIFY_LOGINS_SQL}) GROUP BY lower(username)
"""

SET_LEAVE_STATUS_SQL = """
WITH c AS (SELECT target_id, arg_max(status, request_id) AS s FROM status_changes
           WHERE target = 'leave' AND status IN ('pending', 'approved', 'rejected') GROUP BY target_id)
SELECT l.id, l.employee_id, l.start_date, l.end_date, l.type, COALESCE(c.s, l.status) AS status
FROM leaves l LEFT JOIN c ON c.target_id = l.id
"""

SET_ADVANCE_STATUS_SQL = """
WITH c AS (SELECT target_id, arg_max(status, request_id) AS s FROM status_changes
           WHERE target = 'advance' AND status IN ('pending', 'approved', 'deducted') GROUP BY target_id)
SELECT a.id, a.employee_id, a.amount, a.request_date, COALESCE(c.s, a.status) AS status
FROM advance_payments a LEFT JOIN c ON c.target_id = a.id
"""

CONFIRM_PAYOUTS_SQL = """
SELECT id, employee_id, amount, payout_date,
       CASE WHEN status = 'pending' AND id IN (SELECT target_id FROM status_changes
                                               WHERE target = 'payout' AND status = 'completed')
            THEN 'completed' ELSE status END AS status
FROM payouts
"""

SUBMIT_LEAVES_SQL = """
SELECT r.request_id, r.employee_id, r.start_date, r.end_date, COALESCE(r.leave_type, 'paid') AS type,
       'pending' AS status
FROM staff_requests r JOIN employees e ON e.id = r.employee_id AND e.role = 'employee'
WHERE r.kind = 'leave' AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
  AND (r.leave_type IS NULL OR r.leave_type IN ('paid', 'unpaid'))
"""

SUBMIT_ADVANCES_SQL = """
SELECT r.request_id, r.employee_id, CAST(round(CAST(r.amount AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS amount,
       CAST(r.ts AS DATE) AS request_date, 'pending' AS status
FROM staff_requests r JOIN employees e ON e.id = r.employee_id AND e.role = 'employee'
WHERE r.kind = 'advance' AND r.amount IS NOT NULL AND r.amount > 0 AND r.amount <= 99999999.99
"""

SEED_DEFAULTS_SQL = """
SELECT setting_name, setting_value FROM settings
UNION ALL
SELECT n, CAST(v AS DECIMAL(5,2)) FROM (VALUES ('etf_rate', 3.00), ('epf_employee_rate', 8.00),
                                               ('epf_employer_rate', 12.00)) AS t(n, v)
WHERE n NOT IN (SELECT setting_name FROM settings WHERE setting_name IS NOT NULL)
"""

CHECK_CONSTRAINTS_SQL = """
WITH emp AS (SELECT id FROM employees)
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, id, 'duplicate_id' AS rule FROM employees
    WHERE id IN (SELECT id FROM employees GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'attendance', id, 'duplicate_id' FROM attendance
    WHERE id IN (SELECT id FROM attendance GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'holidays', id, 'duplicate_id' FROM holidays
    WHERE id IN (SELECT id FROM holidays GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'settings', id, 'duplicate_id' FROM settings
    WHERE id IN (SELECT id FROM settings GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'leaves', id, 'duplicate_id' FROM leaves
    WHERE id IN (SELECT id FROM leaves GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'advance_payments', id, 'duplicate_id' FROM advance_payments
    WHERE id IN (SELECT id FROM advance_payments GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'payouts', id, 'duplicate_id' FROM payouts
    WHERE id IN (SELECT id FROM payouts GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'employees', id, 'duplicate_username' FROM employees
    WHERE lower(username) IN (SELECT lower(username) FROM employees WHERE username IS NOT NULL
                              GROUP BY lower(username) HAVING count(*) > 1)
  UNION ALL SELECT 'holidays', id, 'duplicate_holiday_date' FROM holidays
    WHERE holiday_date IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL
                           GROUP BY holiday_date HAVING count(*) > 1)
  UNION ALL SELECT 'settings', id, 'duplicate_setting_name' FROM settings
    WHERE setting_name IN (SELECT setting_name FROM settings WHERE setting_name IS NOT NULL
                           GROUP BY setting_name HAVING count(*) > 1)
  UNION ALL SELECT 'employees', id, 'too_long' FROM employees WHERE length(username) > 50 OR length(name) > 100
  UNION ALL SELECT 'holidays', id, 'too_long' FROM holidays WHERE length(description) > 100
  UNION ALL SELECT 'settings', id, 'too_long' FROM settings WHERE length(setting_name) > 50
  UNION ALL SELECT 'employees', id, 'bad_value' FROM employees WHERE role NOT IN ('admin', 'employee')
  UNION ALL SELECT 'attendance', id, 'bad_value' FROM attendance WHERE action NOT IN ('in', 'out')
  UNION ALL SELECT 'leaves', id, 'bad_value' FROM leaves
    WHERE type NOT IN ('paid', 'unpaid') OR status NOT IN ('pending', 'approved', 'rejected')
  UNION ALL SELECT 'advance_payments', id, 'bad_value' FROM advance_payments
    WHERE status NOT IN ('pending', 'approved', 'deducted')
  UNION ALL SELECT 'payouts', id, 'bad_value' FROM payouts WHERE status NOT IN ('pending', 'completed')
  UNION ALL SELECT 'attendance', id, 'missing_employee' FROM attendance
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM emp)
  UNION ALL SELECT 'leaves', id, 'missing_employee' FROM leaves
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM emp)
  UNION ALL SELECT 'advance_payments', id, 'missing_employee' FROM advance_payments
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM emp)
  UNION ALL SELECT 'payouts', id, 'missing_employee' FROM payouts
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM emp)
  UNION ALL SELECT 'advance_payments', id, 'null_value' FROM advance_payments
    WHERE amount IS NULL OR request_date IS NULL
  UNION ALL SELECT 'payouts', id, 'null_value' FROM payouts WHERE amount IS NULL
  UNION ALL SELECT 'settings', id, 'null_value' FROM settings WHERE setting_value IS NULL
)
"""

LEDGER_STATUS_SQL = f"""
SELECT 'leaves' AS table_name, id, status FROM ({SET_LEAVE_STATUS_SQL})
UNION ALL SELECT 'advance_payments', id, status FROM ({SET_ADVANCE_STATUS_SQL})
UNION ALL SELECT 'payouts', id, status FROM ({CONFIRM_PAYOUTS_SQL})
"""

FAILED_LOGIN_ALERTS_SQL = f"""
WITH f AS (SELECT * FROM ({CLASSIFY_LOGINS_SQL}) WHERE status = 'failure' AND ip_address IS NOT NULL)
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
       ip_address, count(*) AS failures, count(DISTINCT lower(username)) AS distinct_logins
FROM f GROUP BY 1, 2, ip_address HAVING count(*) >= 10
"""

WEEKLY_OVERTIME_COST_SQL = """
WITH w AS (
  SELECT employee_id, CAST(date_trunc('week', ts) AS DATE) AS week_start,
         SUM(COALESCE(overtime_hours, 0)) AS ot, SUM(COALESCE(holiday_hours, 0)) AS hol
  FROM attendance WHERE employee_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY employee_id, CAST(date_trunc('week', ts) AS DATE)
)
SELECT w.employee_id, w.week_start, CAST(w.ot AS DECIMAL(12,2)) AS overtime_hours,
       CAST(w.hol AS DECIMAL(12,2)) AS holiday_hours,
       CAST(ROUND(w.ot * COALESCE(e.hourly_rate, 0) * COALESCE(e.ot_rate, 0), 2) AS DECIMAL(20,2)) AS overtime_cost,
       CAST(ROUND(w.hol * COALESCE(e.hourly_rate, 0) * COALESCE(e.holiday_rate, 0), 2) AS DECIMAL(20,2))
         AS holiday_cost
FROM w JOIN employees e ON e.id = w.employee_id AND e.role = 'employee'
"""

RESTATE_ATTENDANCE_SQL = """
WITH days AS (
  SELECT holiday_date AS d FROM holidays WHERE holiday_date IS NOT NULL UNION SELECT DATE '2025-12-26'
), rows AS (
  SELECT a.*, lag(a.action) OVER w AS before, lag(a.ts) OVER w AS t0, dayofweek(a.ts) = 0 AS sunday,
         dayofweek(a.ts) = 0 OR a.ts::DATE IN (SELECT d FROM days) AS holiday,
         coalesce(e.end_time, '18:00:00')::TIME AS end_time
  FROM attendance a JOIN employees e ON e.id = a.employee_id AND e.role = 'employee'
  WHERE a.ts IS NOT NULL AND a.action IN ('in', 'out')
  WINDOW w AS (PARTITION BY a.employee_id ORDER BY a.ts, a.id)
), shifts AS (
  SELECT *, action = 'out' AND coalesce(before, '') = 'in' AS closes,
         date_diff('second', t0, ts) % 86400 AS span, t0::DATE + end_time AS end_at,
         abs(date_diff('second', t0, t0::DATE + end_time)) % 86400 AS planned
  FROM rows
), hours AS (
  SELECT *,
         CASE WHEN closes AND NOT holiday AND ts > end_at THEN greatest(0, span - planned) ELSE 0 END AS overtime,
         CASE WHEN closes AND holiday THEN span ELSE 0 END AS feast
  FROM shifts
), restated AS (
  SELECT *, ((overtime + 18) // 36 / 100)::DECIMAL(5,2) AS new_overtime_hours,
         ((feast + 18) // 36 / 100)::DECIMAL(5,2) AS new_holiday_hours
  FROM hours
)
SELECT id, employee_id, ts, action, overtime_hours AS old_overtime_hours, new_overtime_hours,
       holiday_hours AS old_holiday_hours, new_holiday_hours, is_holiday AS old_is_holiday, holiday AS new_is_holiday,
       is_sunday AS old_is_sunday, sunday AS new_is_sunday
FROM restated
WHERE overtime_hours IS DISTINCT FROM new_overtime_hours OR holiday_hours IS DISTINCT FROM new_holiday_hours
   OR is_holiday IS DISTINCT FROM holiday OR is_sunday IS DISTINCT FROM sunday
"""
