"""Landed CSV downloads, each with columns of its own in an order of its own."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that a download may have at most.
MAX_COLUMNS = 100


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_by_header(spark: SparkSession, paths: str | Iterable[str], names: list[str]) -> DataFrame:
    """The columns ``names`` of CSV files as text, and each row's ``file``, in one scan.

    The first row of a file names its columns, in any case and order.  Columns
    that a file lacks are null, others are left out, and of columns with the
    same name the first counts.  Quoted values may hold line breaks and doubled
    quotes.  Empty text is null; other text comes back unchanged.
    """
    raw = ", ".join(f"_{i} string" for i in range(MAX_COLUMNS + 1))
    # With line breaks in values a file is never split, so its rows follow their header in the same task.
    cells = (spark.read.schema(raw).option("multiLine", True).option("escape", '"').option("header", False)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(_paths(paths)).select("*", F.input_file_name().alias("file")))

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, {}
        for batch in batches:
            files = batch.column(batch.num_columns - 1).dictionary_encode()
            codes = files.indices.to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)] if len(codes) else []
            for start, end in zip(starts, starts[1:]):
                file = files.dictionary[int(codes[start])].as_py()
                if file != current:
                    header = [batch.column(i)[start].as_py() for i in range(MAX_COLUMNS + 1)]
                    if header[-1] is not None:
                        raise ValueError(f"{file} has more than {MAX_COLUMNS} columns")
                    places = {(name or "").strip("﻿ \t\r").lower(): i for i, name in reversed(list(enumerate(header)))}
                    current, start = file, start + 1
                rows = batch.slice(start, end - start)
                if rows.num_rows:
                    columns = [rows.column(places[n]) if n in places else pa.nulls(rows.num_rows, pa.string()) for n in names]
                    yield pa.RecordBatch.from_arrays([*columns, rows.column(rows.num_columns - 1)], [*names, "file"])

    named = cells.mapInArrow(by_name, ", ".join(f"`{n}` string" for n in [*names, "file"]))
    return named.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in names], "file")


def empty_files(spark: SparkSession, paths: str | Iterable[str], rows: DataFrame) -> DataFrame:
    """The files under ``paths`` from which ``rows`` has none.

    Scans skip files without a byte, so the names come from the listing that
    Spark makes of every input.
    """
    listed = spark.read.format("binaryFile").load(_paths(paths)).inputFiles()
    return spark.createDataFrame([(name,) for name in listed], "file string").join(rows.select("file").distinct(), "file", "left_anti")
