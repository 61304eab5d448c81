"""Jobs and reports over a folder of landed tables.

Each public function takes ``(spark, folder)`` — a session and the folder
holding the landed tables as ``<name>.parquet`` — and returns a lazy
DataFrame; only the pipeline jobs in :mod:`planlake.plans.pipeline` write.
"""
