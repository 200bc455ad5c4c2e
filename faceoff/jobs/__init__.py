"""Named queries over a folder of Parquet tables, one function per query.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds
``shot_events.parquet``, ``game_sales.parquet`` and ``teams.parquet``, and
returns a DataFrame; analyses stay lazy unless the job stores a table.
"""
