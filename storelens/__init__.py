"""Retail store analytics on Spark.

Loads sales, labour and stock-loss data into a star schema, derives fiscal
calendars, checks data quality, reports sales and labour-cost measures and
flags unusual stock loss against each store's own history.  Every operator is
a function from DataFrames to a DataFrame built from Spark's own expressions,
so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
