"""Writers: headed CSV, JSON Lines and Parquet with the options the exports need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: spaces are not trimmed, empty text is written
# bare (no quotes), doubled quotes escape quotes, and nulls are empty fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "escape": '"',
    "quote": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def text_array(col: Column) -> Column:
    """Render an array of strings as ``['a', 'b']`` (``[]`` when empty)."""
    quoted = F.transform(col, lambda x: F.concat(F.lit("'"), F.coalesce(x, F.lit("None")), F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn array columns into their ``['a', 'b']`` text so the frame fits in CSV."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(text_array(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, max_records_per_file: int | None = None,
              partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write headed CSV files with :data:`CSV_WRITE_OPTIONS`.

    ``max_records_per_file`` bounds each file's rows, as bulk exports require; the
    write stays parallel (one or more files per task) rather than funnelled into
    a single file.
    """
    writer = csv_ready(df).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines, keeping null fields as JSON ``null`` instead of omitting them."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
