"""End-to-end jobs over a folder of game tables.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a lazy DataFrame (jobs that publish a table, a quarantine or an
export write it first and return what they wrote).  Reference SQL constants beside a job
state its result in portable SQL over the same tables; the tests compare
the job against them with DuckDB.
"""
