"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an `output_dir`. A `.sql` file next to a job provides an
independent DuckDB implementation of the same result; see `moodtape.sql_definitions`.
"""
