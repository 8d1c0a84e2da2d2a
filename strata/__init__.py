"""strata: analytics jobs for messy operational data, written as Spark DataFrame plans.

Subpackages
-----------
sources    readers and parsers that turn raw tables and texts into typed DataFrames
functions  column expressions (text cleaning, calendar arithmetic, money rounding)
operators  reusable DataFrame -> DataFrame building blocks (keys, windows, profiles, models)
plans      the jobs themselves: brokerage warehouse and marts, counter anomaly detection,
           purchase prediction, film statistics and app event state
streaming  Structured Streaming forms of the jobs that keep state over arriving data
"""

__all__ = ["session"]
