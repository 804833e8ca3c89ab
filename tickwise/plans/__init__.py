"""Runnable jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``: ``feed_records``,
``socket_frames``, ``symbol_dictionary``, ``watchlist``, ``trade_store`` and
``reference_store``.  Jobs that write tables put them under the session's shared
checkpoint folder (see ``tickwise.session.work_root``).
"""
