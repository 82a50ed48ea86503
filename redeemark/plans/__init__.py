"""Batch jobs, grouped by topic.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file next to a job defines its
expected result in DuckDB SQL, and the tests compare the two.
"""
