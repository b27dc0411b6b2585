"""CSV files with a header line, each placed by its own: files may have their columns in any order.

Spark reads all files of one read under one list of columns, by position. So the headers are looked up first, and
files that share a header are read together."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In :func:`read_headed_csv`, the file of each line, and the text of one that doesn't fit its header.
FILE, MALFORMED = "_file", "_malformed"

_READ = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "columnNameOfCorruptRecord": MALFORMED}


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """For each distinct header line below ``path``, its files. As many names reach the driver as there are files, like in any listing of them.
    Files without any line are left out."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            files = batch.column(1).dictionary_encode()
            for i, code in enumerate(files.indices.to_pylist()):
                file = files.dictionary[code].as_py()
                if file != last:
                    found.append({"value": batch.column(0)[i].as_py(), "file": file})
                    last = file
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("value", pa.string()), ("file", pa.string())]))

    headers = defaultdict(list)
    for line, file in lines.where("file_block_start = 0").mapInArrow(first_lines, "value string, file string").collect():
        headers[line.removeprefix("﻿")].append(unquote(file))
    return headers


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, folders: T.StructType | None = None) -> DataFrame:
    """All lines of the CSV files below ``path``, with the columns of ``schema`` placed by header name.

    Empty fields are null; text is otherwise kept as it stands, line breaks and spaces too. A column that a file lacks is null, one that
    ``schema`` lacks is not read, and of two with the same name the first counts. Numbers that can't be read are null. ``folders`` declares
    columns from folder names (``name=value``). Each row has its file in ``_file``. A line with more or fewer fields than its header is kept
    whole in ``_malformed``, and its columns are not to be used. Files with only a header have no rows."""
    folders = folders or T.StructType([])
    parts = []
    for line, files in file_headers(spark, path).items():
        names = next(csv.reader([line]), [])
        places = T.StructType([*[T.StructField(f"field_{i}", T.StringType()) for i in range(len(names))], T.StructField(MALFORMED, T.StringType()), *folders])
        rows = spark.read.schema(places).options(**_READ).option("basePath", path).csv(files)
        values = [F.nullif(F.col(f"field_{names.index(f.name)}"), F.lit("")).try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType) for f in schema]
        parts.append(rows.select(*[v.alias(f.name) for v, f in zip(values, schema)], *folders.fieldNames(), F.col("_metadata.file_path").alias(FILE), MALFORMED))
    none = spark.createDataFrame([], T.StructType([*schema, *folders, T.StructField(FILE, T.StringType()), T.StructField(MALFORMED, T.StringType())]))
    return reduce(DataFrame.unionByName, parts, none)
