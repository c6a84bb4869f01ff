"""Typed scan of the marketplace tables into one immutable bundle."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from marketlens import schema

_FORMATS = ("parquet", "csv", "json", "orc")


@dataclass(frozen=True)
class Marketplace:
    """The twelve marketplace tables, each a DataFrame with its declared schema.

    The bundle is immutable: a change job returns a new bundle via
    :meth:`with_tables` and never touches the input files.
    """

    accounts: DataFrame
    shops: DataFrame
    shoppers: DataFrame
    listings: DataFrame
    photos: DataFrame
    order_lines: DataFrame
    reviews: DataFrame
    favorites: DataFrame
    complaints: DataFrame
    saved_reports: DataFrame
    order_actions: DataFrame
    wallet_events: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Marketplace":
        return replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        for f in fields(self):
            yield f.name, getattr(self, f.name)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table or feed file ``{location}/{name}.{fmt}`` with its declared schema."""
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {_FORMATS}")
    reader = spark.read.schema((schema.TABLES | schema.FEEDS)[name])
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Marketplace:
    """Typed scan of every marketplace table stored under ``location``.

    Scans are lazy: only the columns and rows an operator needs are read, and
    filters reach the Parquet reader as pushed predicates.  The session is
    given a checkpoint folder if it has none (see
    :func:`marketlens.session.ensure_checkpoint_dir`), since several operators
    cut lineage with ``checkpoint()``.
    """
    from marketlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return Marketplace(**{name: read_table(spark, location, name, fmt) for name in schema.TABLES})


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None) -> DataFrame:
    """Read one table over JDBC and cast it to the declared schema."""
    from pyspark.sql import functions as F

    raw = spark.read.jdbc(url, name, properties=properties or {})
    return raw.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TABLES[name].fields]
    )
