"""marketlens: marketplace analytics and bulk table changes on Spark.

Operators are plain functions from DataFrames to DataFrames over a
:class:`~marketlens.sources.tables.Marketplace` bundle of typed tables.
"""

from marketlens.sources.tables import Marketplace, load_tables

__all__ = ["Marketplace", "load_tables"]
