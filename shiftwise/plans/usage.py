"""Jobs on how kiosks, devices and the site are used, each with SQL that states its result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftwise.operators import usage
from shiftwise.session import run_dir
from shiftwise.sources.sinks import read_table, write_table
from shiftwise.sources.tables import Tables

#: User names of the accounts that several people use.
KIOSKS = ("frontdesk.kiosk",)

KIOSK_USAGE_SQL = """
WITH p AS (
  SELECT DISTINCT ON (id) id, employee_id, ts, latitude, longitude FROM punches
  WHERE employee_id IN (SELECT id FROM employees WHERE lower(username) = 'frontdesk.kiosk')
), d AS (SELECT punch_id, max(device_id) AS device_id FROM punch_devices GROUP BY punch_id)
SELECT employee_id, date_trunc('hour', ts) AS hour, count(*) AS punches, count(DISTINCT device_id) AS devices,
       count(DISTINCT CASE WHEN latitude <> 0 AND longitude <> 0
                           THEN (round(latitude, 4), round(longitude, 4)) END) AS places
FROM p LEFT JOIN d ON d.punch_id = p.id GROUP BY 1, 2
"""

SHARED_DEVICES_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, employee_id, ts FROM punches WHERE employee_id IS NOT NULL),
d AS (SELECT punch_id, max(device_id) AS device_id FROM punch_devices GROUP BY punch_id),
r AS (
  SELECT device_id, employee_id, ts, lag(employee_id) OVER w AS other, lag(ts) OVER w AS earlier,
         count(*) OVER (PARTITION BY device_id, employee_id) AS own
  FROM p JOIN d ON d.punch_id = p.id WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, id)
)
SELECT device_id, count(*) AS punches, count(DISTINCT employee_id) AS employees, max(own) / count(*) AS top_share,
       count(*) FILTER (WHERE other <> employee_id AND ts <= earlier + INTERVAL 120 SECOND) AS handovers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY device_id HAVING count(DISTINCT employee_id) > 1
"""

SITE_OCCUPANCY_SQL = """
WITH states AS (
  SELECT employee_id, ts, arg_max(action, id) AS action FROM attendance
  WHERE employee_id IS NOT NULL AND ts IS NOT NULL AND action IN ('in', 'out') GROUP BY 1, 2
), spans AS (
  SELECT employee_id, action, ts AS a, coalesce(lead(ts) OVER (PARTITION BY employee_id ORDER BY ts), TIMESTAMP '9999-01-01') AS b
  FROM states
), stays AS (SELECT employee_id, a, b FROM spans WHERE action = 'in'),
hours AS (SELECT unnest(range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS hour),
moments AS (SELECT hour, hour AS m FROM hours UNION SELECT date_trunc('hour', a), a FROM stays),
counts AS (SELECT hour, m, count(a) AS n FROM moments LEFT JOIN stays ON a <= m AND b > m GROUP BY 1, 2),
peaks AS (SELECT hour, max(n) AS peak FROM counts GROUP BY 1)
SELECT hour, count(DISTINCT employee_id) AS present, any_value(peak) AS peak
FROM hours JOIN peaks USING (hour) LEFT JOIN stays ON a < hour + INTERVAL 1 HOUR AND b > hour GROUP BY 1
"""


def kiosk_usage_report(spark: SparkSession, data_dir: str, accounts: Sequence[str] = KIOSKS) -> DataFrame:
    """Punches, devices and punching spots of each shared account by hour, to size kiosks."""
    t = Tables(spark, data_dir)
    return usage.kiosk_usage(t.punches, t.employees, t.punch_devices, accounts)


def shared_device_review(spark: SparkSession, data_dir: str, window_seconds: int = 120) -> DataFrame:
    """Devices that several employees punch from: a phone passed between colleagues, or a kiosk."""
    t = Tables(spark, data_dir)
    return usage.shared_devices(t.punches, t.punch_devices, window_seconds)


def site_occupancy(
    spark: SparkSession, data_dir: str, start=datetime(2025, 11, 1), end=datetime(2026, 1, 1)
) -> DataFrame:
    """How many employees are on site in each hour, for staffing, rooms and evacuation plans."""
    moves = write_table(usage.site_moves(Tables(spark, data_dir).attendance), f"{run_dir(spark, 'site_occupancy')}/moves")
    return usage.site_occupancy(read_table(spark, moves), start, end)
