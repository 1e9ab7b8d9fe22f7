"""finspark: banking and wealth analytics as Spark DataFrame jobs.

Every job is a function from DataFrames (or a data folder) to DataFrames. The
work runs on Spark: grouping, joins, windows and MLlib. Python code only builds
plans, except for a few grouped numeric helpers that run inside tasks.
"""

__version__ = "0.1.0"
