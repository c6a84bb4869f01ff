"""Picture files in and out: bulk ingest from a folder, and hex export as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.catalog import export_photos_frame
from marketlens.sources.files import files_below
from marketlens.sources.tables import Marketplace

# File name extensions accepted for pictures, compared without case.
PICTURE_EXTENSIONS = ("png", "jpg", "jpeg", "gif")
# Largest accepted upload, in bytes (16 MiB).
UPLOAD_CAP = 16 * 1024 * 1024

EXPORT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("images", T.ArrayType(T.StringType())),
])


def export_photos(m: Marketplace, out_path: str) -> DataFrame:
    """Write each product's pictures as hex strings to JSON files and read them back."""
    export_photos_frame(m).write.mode("errorifexists").json(out_path)
    return m.photos.sparkSession.read.schema(EXPORT_SCHEMA).json(out_path)


def read_picture_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every file under ``folder`` with its name, extension, size and bytes."""
    files = files_below(spark, folder) if recursive else spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        "path", name.alias("file_name"),
        F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).alias("extension"),
        F.col("length").alias("file_size"), F.col("content"),
    )


def product_picture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Picture files laid out as ``folder/<product_id>/<file name>``: path, product_id, length, content."""
    files = read_picture_files(spark, folder)
    owner = F.element_at(F.split("path", "/"), -2)
    return files.select("path", owner.try_cast("long").alias("product_id"), F.col("file_size").alias("length"), "content")


def accepted_pictures(files: DataFrame) -> DataFrame:
    """Files whose last extension is a picture type and whose size is within the upload cap."""
    return files.where(
        F.col("extension").isin(*PICTURE_EXTENSIONS) & (F.col("file_size") <= F.lit(UPLOAD_CAP))
    )
