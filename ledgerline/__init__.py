"""ledgerline: multi-entity financial planning and analysis on Spark.

Operators take and return DataFrames and stay lazy. Jobs in
``ledgerline.plans`` read a folder of Parquet tables and compose the
operators into the queries a planning team runs: statement projection,
warehouse loads, quarterly KPIs, variance bridges, scenario comparison,
forecasting and report text.
"""

__version__ = "0.1.0"
