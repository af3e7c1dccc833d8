"""End-to-end jobs. Each module offers DataFrame pipelines and, for every job, a
function of ``(spark, root)`` that reads the raw tables stored under ``root``
(``<root>/<table>.parquet``) and returns the job's result as a lazy DataFrame."""
