"""cabwise: trip-record analytics on Spark.

Operators take DataFrames and return lazy DataFrames built from built-in Spark
expressions; :mod:`cabwise.plans.batch` and :mod:`cabwise.streaming.jobs` bind
them to a folder of tables.
"""

__version__ = "0.1.0"
