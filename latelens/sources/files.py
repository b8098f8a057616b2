"""Headed CSV and Parquet folders: writers that replace earlier output and a
CSV reader that restores declared column types by name."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.functions.timeparse import TIME_FORMAT, parse_time

# CSV dialect of every export: header line, RFC 4180 quoting (a quote inside a
# field is doubled), nulls as empty unquoted fields, empty text as "" (Spark's
# default for both directions), and
# leading or trailing blanks kept as part of the text.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
}


def write_counted(df: DataFrame, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> int:
    """Write ``df`` to ``path``, replacing earlier content; return rows written.

    The plan is never run a second time: for Parquet the count comes from the
    written files' footers, for other formats from an observation of the
    rows as they are written.
    """
    seen = None
    if fmt != "parquet":
        seen = Observation(f"written_{uuid.uuid4().hex}")
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("overwrite").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    if seen is not None:
        return int(seen.get["rows"])
    return df.sparkSession.read.parquet(path).count()


def write_csv(df: DataFrame, path: str) -> int:
    """Headed CSV folder, replacing any earlier export; returns rows written."""
    return write_counted(df, path, "csv", CSV_OPTIONS)


# Reading marks an unquoted empty field with this stand-in, which Spark then
# turns into null, while a quoted empty field ("") stays the empty string.
# With the default ("") both kinds of empty field would read as null.
READ_NULL_MARK = "\u0000"


def cast_or_fail(text: Column, field: T.StructField) -> Column:
    """``text`` as the type of ``field``; null stays null, and text of another form raises."""
    misfit = F.raise_error(F.concat(F.lit(f"no {field.dataType.simpleString()} for {field.name}: "), text))
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(field.dataType), misfit.cast(field.dataType)))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder as text and cast each column to ``schema`` by name.

    A value that does not fit its type fails the job, whatever the session's
    ANSI setting. Quoted line breaks are allowed (``multiLine``), so files are
    not split inside a record. Text columns are taken as written: the text 'None' stays
    text and only empty unquoted fields are null.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARK)
           .option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    columns = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = parse_time(c)
        elif not isinstance(field.dataType, T.StringType):
            c = cast_or_fail(c, field)
        columns.append(c.alias(field.name))
    return raw.select(*columns)
