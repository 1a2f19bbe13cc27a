"""Dashboard analytics over messy point-of-sale exports, on Spark.

Reads locale-formatted exports, types their text cells, and answers the
queries behind a sales dashboard: KPIs, top-N categories, composition, time
trends, scatter points, sorted pages and filter values, all under one shared
set of filters. Every operator is a DataFrame or Column expression.
"""

__version__ = "0.1.0"
