"""Named reports and jobs over a folder of tables.

Each function here takes ``(spark, tables_dir)`` -- the folder holding
``bid_log.parquet``, ``bid_log_text.parquet``, ``app_dict_lines.parquet`` and
``app_name_store.parquet`` -- reads what it needs and returns the report as a
DataFrame.  Jobs that also write files put them in a fresh folder under the
session's shared work folder (see :mod:`bidscope.session`).
"""
