"""Headered UTF-8 CSV: loading seed files by header name and exporting results.

Columns are bound by header name, so files may order their columns freely.
Quotes are escaped by doubling and NULL is an empty field, which keeps text --
accents, Unicode form, case, surrounding spaces, commas, quotes and line
breaks -- unchanged across a round trip. The file format has no separate
spelling for an empty string, so one loads back as NULL. Times are written and
read as yyyy-MM-dd HH:mm:ss wall-clock text.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat import constants as C
from dockstat import schemas
from dockstat.functions.expressions import parse_timestamp
from dockstat.sources.tables import project_columns

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": C.TIMESTAMP_PATTERN,
    "dateFormat": "yyyy-MM-dd",
}


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """Paths of the CSV files under ``path``, by header line and whether values hold line breaks.

    A value with a line break leaves an odd number of quotes on the line where it begins.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    broken = F.regexp_count("value", F.lit('"')) % 2 == 1
    files = lines.groupBy("file").agg(
        F.min_by("value", F.when(F.col("block") == 0, F.col("at"))).alias("header"), F.bool_or(broken).alias("broken"))
    out: dict[tuple[str, bool], list[str]] = {}
    for r in files.collect():  # one short row per file
        out.setdefault((r.header, r.broken), []).append(r.file)
    return out


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             headers: dict[str, str] | None = None, multi_line: bool = False) -> DataFrame:
    """Load a headered CSV file or folder as a typed table.

    ``headers`` maps file headers to column names; without it the header names
    are the column names. With ``schema`` every column is cast to its declared
    type; without it types are inferred. Each file is bound by its own header,
    so files may order their columns differently. A value that does not fit its
    type and a row with too many or too few fields fail the load. Files with
    line breaks in quoted values are found by a first pass over the lines; only
    these are read whole, all others are split among tasks. Where types are
    inferred there is no such pass, and line breaks need ``multi_line``.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
    if schema is None and headers is None:
        return reader.option("inferSchema", "true").option("multiLine", multi_line).csv(path)
    mapping = headers or {f.name: f.name for f in schema.fields}
    cols = []
    for header, name in mapping.items():
        c = F.col(f"`{header}`")
        if schema is not None:
            dtype = schema[name].dataType
            if isinstance(dtype, T.TimestampNTZType):
                c = parse_timestamp(c)
            elif not isinstance(dtype, T.StringType):
                c = c.cast(dtype)
        cols.append(c.alias(name))
    parts = []
    for (header, broken), files in _files_by_header(spark, path).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        # Without column pruning the parser checks every field of a row.
        parts.append(reader.option("columnPruning", "false").option("multiLine", multi_line or broken).schema(
            text).csv(files).select(*cols))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in mapping.values()])
                                     if schema is None else schema)
    return reduce(DataFrame.unionByName, parts)


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Write ``df`` as a headered CSV folder at a new ``path`` (an existing one is an error).

    ``headers`` maps column names to the header names to write.
    """
    out = project_columns(df, headers) if headers else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def _invert(mapping: dict[str, str]) -> dict[str, str]:
    return {v: k for k, v in mapping.items()}


SEED_FILES = {
    "inbound_operations": (C.OPERATION_CSV_HEADERS, schemas.APPOINTMENTS),
    "facilities": (C.FACILITY_CSV_HEADERS, schemas.FACILITIES),
    "sellers": (C.SELLER_CSV_HEADERS, schemas.SELLERS),
}


def export_seed_csv(df: DataFrame, path: str, table: str) -> None:
    """Write an input table as a seed file with its original headers."""
    headers, schema = SEED_FILES[table]
    export_csv(df.select(*[f.name for f in schema.fields]), path, _invert(headers))


def load_seed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load one seed file (original headers, any column order) as a typed input table."""
    headers, schema = SEED_FILES[table]
    return load_csv(spark, path, schema, headers)
