"""Structured Streaming jobs over arriving line files.

Every job reads a folder of Parquet line files ``(line_no, line[, path])`` as a
stream, keeps its progress in a checkpoint folder and runs with
``trigger(availableNow=True)``: it processes whatever has arrived, then stops.
Started again with the same folders it resumes where it stopped. Batch outputs
are written to folders keyed by the batch id, so a batch replayed after a stop
overwrites its own output instead of adding to it.
"""
