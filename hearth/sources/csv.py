"""CSV input and output for register records.

Register extracts are headerless, fully quoted CSV with a fixed positional
schema. Reading never infers types (a declared schema is both faster and
stable); writing quotes every field and doubles embedded quotes so that the
files read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.parsing import parse_date, parse_price
from hearth.sales import SALES_SCHEMA
from hearth.session import scratch_path
from hearth.sources import records

# Microsecond timestamps with an explicit offset, so a round trip is exact in any session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Doubles with an exponent, as Spark writes large ones.
EXPONENT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"
# Rows per written file, for readers that take a file with line breaks in fields as a whole.
ROWS_PER_FILE = 1_000_000


def read_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType = SALES_SCHEMA, header: bool = False
) -> DataFrame:
    """Read CSV files into a declared schema, with no type inference.

    Fields map by position and are read as text first, so numbers and dates follow the
    register's own rules: a plain or exponent number or NaN, and a date as
    ``YYYY-MM-DD[ HH:MM]`` or as ``write_csv`` writes it; anything else becomes null. A
    doubled quote inside a quoted field stands for one quote, and a line break inside
    quotes belongs to the field.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = _read_rows(spark, path, text, header)
    return rows.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def _read_rows(spark: SparkSession, path: str, schema: T.StructType | None, header: bool) -> DataFrame:
    """The rows of CSV files, by many tasks also where one file is large.

    Files whose every record is one line are split by Spark's own reader. Where fields hold
    line breaks, whole records are put together first. Without a ``schema`` types are inferred.
    """
    reader = spark.read.options(header=header, escape='"', mode="PERMISSIVE", inferSchema=schema is None)
    lines = records.text_lines(spark, path)
    if not records.has_broken_lines(lines):
        return (reader.schema(schema) if schema else reader).csv(path)
    if schema is None:
        # types don't depend on the kind of white space in a text, so they are inferred from records on one line each
        flat = scratch_path(spark, "csv-records")
        records.whole_records(lines, header).select(F.translate("record", "\r\n", "  ")).write.text(flat)
        kinds = reader.option("header", False).csv(flat).schema
        names = spark.read.options(header=header, escape='"', multiLine=True).csv(path).columns
        schema = T.StructType([T.StructField(n, k.dataType) for n, k in zip(names, kinds)])
    fields = F.from_csv("record", F.lit(schema.toDDL()), {"escape": '"', "mode": "PERMISSIVE"})
    return records.whole_records(lines, header).select(fields.alias("fields")).select("fields.*")


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DoubleType):
        return F.coalesce(parse_price(text), F.when(text.rlike(EXPONENT_PATTERN), text.try_cast("double")))
    if isinstance(kind, T.TimestampType):
        return F.coalesce(parse_date(text), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def read_inferred_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV files that carry a header line, taking names from it and inferring types.

    Inference costs an extra pass over the input.
    """
    return _read_rows(spark, path, None, header)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line, every column as text and empty fields as null."""
    names = spark.read.options(header=True, escape='"', multiLine=True).csv(path).columns
    rows = _read_rows(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]), header=True)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV part files: header line, every field quoted.

    One part file per task keeps the write parallel; there is no row-number column.
    Leading and trailing spaces are kept (the writer trims them by default).
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def write_lines(df: DataFrame, column: str, path: str, order_by: str | None = None) -> None:
    """Write one text column as a single text file, in ``order_by`` order if given.

    Only for bounded outputs (a cut of the first N lines): a single file is
    written by a single task.
    """
    out = df.select(column, *([order_by] if order_by else []))
    out = out.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(order_by)
    out.select(column).write.mode("overwrite").text(path)
