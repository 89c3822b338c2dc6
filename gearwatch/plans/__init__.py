"""End-to-end batch jobs over a folder of telemetry tables.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs
that store tables write under the session's checkpoint folder and return the
table read back.
"""
