"""Named jobs, each a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the topic dumps ``txn_raw.parquet``,
``account_cdc.parquet`` and ``login_events.parquet``.
"""
