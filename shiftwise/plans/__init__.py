"""Jobs: each reads the tables of one folder, runs operators and publishes its outputs.

Every job takes ``(spark, data_dir, ...)`` with keyword parameters, writes what it
publishes under a fresh run folder of the session's work root, and returns the
result DataFrame.
"""
