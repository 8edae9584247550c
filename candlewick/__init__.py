"""candlewick: market time-series analytics on Spark.

Price bars live in one long table keyed by ``(symbol, ts)``. Every operator is a
``DataFrame -> DataFrame`` transform built from Spark SQL expressions, so a single
job covers all symbols at once and Catalyst plans the whole chain.

Subpackages
-----------
sources    reading the raw tables (trades, vendor bar files, stored features, ...)
functions  column helpers shared by operators (rolling frames, flags, safe division)
operators  the analytics: bars, indicators, patterns, quality, market views,
           clustering, regimes, strategy evaluation, fit-result tables
plans      end-to-end jobs that read a data folder and return a result DataFrame
streaming  incremental versions of the ingest and bar-building jobs
"""

__version__ = "0.1.0"
