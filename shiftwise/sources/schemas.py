"""Spark schemas of the stored tables and of the raw inputs the jobs receive.

Times of day are ``HH:mm:ss`` strings, punch and login times are wall-clock
``TIMESTAMP_NTZ`` values, money is ``DECIMAL(10,2)``, hours and percentages
``DECIMAL(5,2)`` and coordinates ``DECIMAL(10,6)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STORED = {
    "employees": (
        "id BIGINT, username STRING, name STRING, role STRING, hourly_rate DECIMAL(10,2), "
        "start_time STRING, end_time STRING, ot_rate DECIMAL(10,2), holiday_rate DECIMAL(10,2), "
        "tax_rate DECIMAL(5,2)"
    ),
    "attendance": (
        "id BIGINT, employee_id BIGINT, ts TIMESTAMP_NTZ, action STRING, overtime_hours DECIMAL(5,2), "
        "holiday_hours DECIMAL(5,2), is_holiday BOOLEAN, is_sunday BOOLEAN, latitude DECIMAL(10,6), "
        "longitude DECIMAL(10,6)"
    ),
    "holidays": "id BIGINT, holiday_date DATE, description STRING",
    "settings": "id BIGINT, setting_name STRING, setting_value DECIMAL(5,2)",
    "leaves": (
        "id BIGINT, employee_id BIGINT, start_date DATE, end_date DATE, type STRING, status STRING"
    ),
    "advance_payments": (
        "id BIGINT, employee_id BIGINT, amount DECIMAL(10,2), request_date DATE, status STRING"
    ),
    "payouts": (
        "id BIGINT, employee_id BIGINT, amount DECIMAL(10,2), payout_date TIMESTAMP_NTZ, status STRING"
    ),
    "audit_logs": (
        "id BIGINT, username STRING, ts TIMESTAMP_NTZ, role STRING, status STRING, ip_address STRING"
    ),
}

RAW = {
    "punches": (
        "id BIGINT, employee_id BIGINT, ts TIMESTAMP_NTZ, action STRING, latitude DOUBLE, "
        "longitude DOUBLE, received_at TIMESTAMP_NTZ"
    ),
    "punch_devices": "punch_id BIGINT, device_id BIGINT",
    "login_attempts": (
        "id BIGINT, username STRING, ts TIMESTAMP_NTZ, password_ok BOOLEAN, ip_address STRING"
    ),
    "payout_requests": "request_id BIGINT, employee_id BIGINT, amount DOUBLE, ts TIMESTAMP_NTZ",
    "status_changes": (
        "request_id BIGINT, ts TIMESTAMP_NTZ, target STRING, target_id BIGINT, status STRING"
    ),
    "staff_requests": (
        "request_id BIGINT, employee_id BIGINT, ts TIMESTAMP_NTZ, kind STRING, amount DOUBLE, "
        "start_date DATE, end_date DATE, leave_type STRING"
    ),
}

DDL = {**STORED, **RAW}

# Column defaults of the stored schema, used when conforming old extracts and seeding rows.
DEFAULTS = {
    "employees": {
        "role": "employee",
        "start_time": "09:00:00",
        "end_time": "18:00:00",
        "ot_rate": "1.50",
        "holiday_rate": "2.00",
        "tax_rate": "0.00",
    },
    "attendance": {
        "overtime_hours": "0.00",
        "holiday_hours": "0.00",
        "is_holiday": False,
        "is_sunday": False,
    },
    "leaves": {"type": "paid", "status": "pending"},
    "advance_payments": {"status": "pending"},
    "payouts": {"status": "pending"},
}

# Allowed values of the enumerated columns.
ROLES = ("admin", "employee")
ACTIONS = ("in", "out")
LEAVE_TYPES = ("paid", "unpaid")
LEAVE_STATUSES = ("pending", "approved", "rejected")
ADVANCE_STATUSES = ("pending", "approved", "deducted")
PAYOUT_STATUSES = ("pending", "completed")

# Maximum lengths, in characters, of the bounded text columns.
MAX_LENGTH = {
    ("employees", "username"): 50,
    ("employees", "name"): 100,
    ("holidays", "description"): 100,
    ("settings", "setting_name"): 50,
    ("audit_logs", "username"): 50,
    ("audit_logs", "ip_address"): 45,
}


def schema(name: str) -> StructType:
    """The StructType of table or input ``name``."""
    return StructType.fromDDL(DDL[name])
