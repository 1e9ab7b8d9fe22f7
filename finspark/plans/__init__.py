"""Runnable jobs: the batch loads with their sinks, and one function per
named query taking ``(spark, data_dir)`` and returning a DataFrame."""
