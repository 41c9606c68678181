"""End-to-end jobs over a dataset folder that holds one Parquet table per name.

Every job takes ``(spark, base)`` where ``base`` is the folder, and returns a
DataFrame.  Jobs that write (staged tables, exports, reports) write into a
fresh run folder of the workspace (see ``cohortlab.workspace``).
"""
