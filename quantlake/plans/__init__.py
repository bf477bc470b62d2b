"""Entry points: each reads the input tables from a folder and runs one job.

Every function here takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet``. Jobs that write output put it in a fresh
folder under the session's ``spark.checkpoint.dir``; the ``run_*`` functions
they wrap take explicit output paths instead.
"""
