"""Whole files of a folder as rows, listed and read by tasks however many there are."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.snapshot import _fs

# Most folders that one task lists, or files that it reads, on average.
PER_TASK = 1_000
# Bytes that one task reads on average, and that it holds before passing them on.
TASK_BYTES = 128 * 1024 * 1024
HELD_BYTES = 16 * 1024 * 1024


def _reachable(uri: str) -> bool:
    """Whether pyarrow, with which tasks list and read, sees a folder at ``uri``."""
    from pyarrow import ArrowException, fs

    try:
        store, base = fs.FileSystem.from_uri(uri)
        return store.get_file_info(base).type == fs.FileType.Directory
    except (ArrowException, OSError):
        return False


def _hidden(name: str) -> bool:
    """Names that Spark's readers leave out."""
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


def _entries(uri: str):
    """Of each folder named in the input, its files and folders with their names below ``uri``."""
    def listed(batches):
        import pyarrow as pa
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(uri)

        def rows():
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    for x in store.get_file_info(fs.FileSelector(base + folder)):
                        if not _hidden(x.base_name):
                            yield f"{folder}/{x.base_name}", x.size or 0, x.type == fs.FileType.Directory

        found = rows()
        while page := list(islice(found, 10_000)):
            names, lengths, folders = zip(*page)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(lengths, pa.int64()), pa.array(folders, pa.bool_())],
                ["name", "length", "is_folder"])
    return listed


def _content(uri: str, name: str) -> Column:
    """The bytes of the file; read only where a query uses the column."""
    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(uri)
        for names in batches:
            held, size = [], 0
            for name in names:
                with store.open_input_file(base + name) as file:
                    held.append(file.read())
                size += len(held[-1])
                if size >= HELD_BYTES:
                    yield pd.Series(held, dtype=object)
                    held, size = [], 0
            if held:
                yield pd.Series(held, dtype=object)
    return content(name)


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` and the folders below it: path, length, content.

    Rows are those of Spark's ``binaryFile`` reader, which leaves out empty
    files.  That reader keeps an entry for each file on the driver; here tasks
    list the folders, one level after another, and the list stays in the
    checkpoint folder.  Where pyarrow does not reach the folder, or ``folder``
    is a pattern, Spark's reader is used.
    """
    hadoop, location = _fs(spark, folder)
    root = hadoop.makeQualified(location)
    path, uri = root.toString(), root.toUri().toASCIIString()
    if not _reachable(uri):
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
            "path", "length", "content")
    ensure_checkpoint_dir(spark)
    folders, count, levels = spark.createDataFrame([("",)], "name string"), 1, []
    while count:
        level = folders.repartition(1 + count // PER_TASK).mapInArrow(
            _entries(uri), "name string, length long, is_folder boolean").checkpoint()
        levels.append(level.where("not is_folder and length > 0").select("name", "length"))
        folders = level.where("is_folder").select("name")
        count = folders.count()
    files = reduce(DataFrame.unionByName, levels)
    number, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    return files.repartition(1 + max(number // PER_TASK, size // TASK_BYTES), "name").select(
        F.concat(F.lit(path), "name").alias("path"), "length", _content(uri, "name").alias("content"))
