"""Runnable jobs. Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the landed and stored tables as ``<name>.parquet``.
Jobs that also write tables put them under the session's work folder (see
``lodgeflow.session.work_dir``) or under an explicit ``out_dir``.
"""
