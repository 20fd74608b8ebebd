"""Batch jobs, grouped by subject.

A job takes a SparkSession and the directory of the fleet's tables and returns its result. Jobs that also write data
take an `output` directory and never overwrite its contents; by default they create one under `spark.checkpoint.dir`.

"Readings" always means deduplicated telemetry (resent rows removed) with NaN converted to null. Categories are matched
exactly, without normalization. The `*_sql` modules are plain DuckDB SQL reference implementations that the tests
compare the jobs against.
"""
