"""Continuous versions of the ingest and ledger jobs.

Every stream reads Parquet files as they land in a folder and hands each
micro-batch to ``foreachBatch``.  A micro-batch writes only into folders named
after its epoch, with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it; Spark's checkpoint records which epochs are
committed.  State that must outlive a micro-batch (clock state per employee,
winning ledger changes) is itself a table written per epoch and read by the next
one, computed with the same DataFrame operators as the batch jobs.
"""
