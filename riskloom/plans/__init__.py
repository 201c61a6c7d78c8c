"""Jobs for the credit default pipeline.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new directory in the session's scratch space. Each module
lists its jobs in ``JOBS`` to expose them through the CLI.
"""
