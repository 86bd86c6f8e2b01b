"""Structured Streaming jobs that keep output tables up to date between daily runs.

Sales rows arrive weeks late and some are dated a year ahead, so no job uses a watermark: it would
drop late rows and be advanced by future-dated ones. The directory job has a bounded key space and
uses Spark's state store. Jobs whose key space grows over time keep their totals in their output
table instead, and read and rewrite only the month partitions affected by a batch.

Given an `inbox`, a job processes the Parquet files that have landed in `<inbox>/<table>` since its
last run with the same `output`. Without one, it replays the history of its `source`.
"""
