"""eventide: event analytics on Spark.

Plain functions from DataFrames to DataFrames for behaviour logs, click streams,
orders and payments, keyed readings and text: sliding-window top-N, exact and
approximate unique visitors, running aggregates, interval and window joins,
reconciliation, late-data handling, timer-driven alerts and connectors.
Every function works on batch DataFrames; the ``streaming`` package runs the
same logic as Structured Streaming queries with saved progress.
"""

__version__ = "0.1.0"
