"""Built-in jobs that run on a ``Dataset`` directory.

Each job takes ``(spark, data_dir)`` followed by its own options, and returns a DataFrame. Jobs that
write take an ``output_dir``, which defaults to a temporary directory deleted on application exit.
"""
