"""comanda: restaurant-chain order analytics as Spark DataFrame jobs.

Every query is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a folder of Parquet tables or an already built ``Tables``.
The work runs on Spark: scans, joins, aggregates and windows are declared
with the DataFrame API and planned by Catalyst.
"""

from comanda.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
