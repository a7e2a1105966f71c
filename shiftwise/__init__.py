"""shiftwise: attendance and payroll analytics on Spark.

Raw clock-in/clock-out punches become geofenced, correctly sequenced attendance rows;
attendance, pay terms and ledgers become payroll registers, payslips, running
statements, CSV exports and ledger snapshots.  Every job is a set-at-a-time
DataFrame plan over the whole workforce; the streaming jobs run the same rules
with Structured Streaming.

Layout:
  sources    table schemas, typed scans, snapshot and CSV sinks
  functions  column expressions (distance, escaping, rounding, periods, clocks)
  operators  DataFrame -> DataFrame building blocks
  plans      jobs that read a table folder, run operators and write outputs
  streaming  the same rules as continuous queries
"""

__version__ = "0.1.0"
