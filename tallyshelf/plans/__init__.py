"""Spark jobs, organized by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write or
publish output also take ``out_dir``, followed by options as keyword arguments. Jobs are composed of
DataFrame transformations that can be reused with any data source.
"""
