"""Runnable jobs: each takes a session and the folder of stored tables.

A job reads the tables it needs from ``<tables_dir>/<name>.parquet``, runs
the operators and returns the result DataFrame.  Jobs that also persist new
table versions write them under a fresh folder of the shared output folder
(see :func:`deckframe.config.run_dir`).
"""
