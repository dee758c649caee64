"""Batch jobs, grouped by subject.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
