"""rowsmith: batch and streaming analytics over order records, web access logs and
course submission histories, written as composable Spark DataFrame functions.

Every operator takes and returns DataFrames built from Spark's own expressions, so
Catalyst plans each job end to end: filters reach the scans, aggregates are split
into partial and final steps, and joins pick their strategy at run time.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
