"""Jobs over landed CSV extracts and CSV round trips of the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.parsing import DATE_ONLY_PATTERN, DATE_TIME_PATTERN, DECIMAL_PATTERN
from hearth.operators import cleaning, extracts, profiling
from hearth.sales import REQUIRED_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from hearth.session import scratch_path
from hearth.sources import csv
from hearth.sources.tables import price_paid, price_paid_lines

INGEST_COLUMNS = ["file_name", "line_no", *SALES_COLUMNS]


def ingest_extract_files(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Type every non-blank extract line into the 16-column register, writing the typed table."""
    out = output_path or scratch_path(spark, "typed-extracts")
    typed = extracts.parse_lines(price_paid_lines(spark, tables_dir))
    typed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*INGEST_COLUMNS)


def csv_parse_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Extract lines that fail to parse cleanly, with the first failing check as reason.

    Rejects go to the quarantine table and the passing lines, unchanged, to the
    table beside it, in one pass; returns the quarantine table.
    """
    out = quarantine_path or scratch_path(spark, "quarantine")
    rejected, _passed = extracts.quarantine(price_paid_lines(spark, tables_dir), out)
    return spark.read.parquet(rejected).select("file_name", "line_no", "reason", "line")


def write_sales_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the register as CSV (header, quoted fields) and read the folder back with the schema."""
    out = output_path or scratch_path(spark, "sales-csv")
    csv.write_csv(price_paid(spark, tables_dir).select(*SALES_COLUMNS), out, header=True)
    return csv.read_typed_csv(spark, out, SALES_SCHEMA, header=True)


def load_register(spark: SparkSession, csv_path: str, output_path: str | None = None) -> DataFrame:
    """Load a headerless CSV register (a file or folder) and store its complete sales as a typed table.

    Lines are typed as landed extract lines are; header lines drop out, since their
    price is no number. The other jobs read the stored table as ``price_paid``.
    """
    out = output_path or scratch_path(spark, "register")
    lines = spark.read.option("recursiveFileLookup", True).text(csv_path)
    sales = cleaning.drop_incomplete(extracts.parse_lines(lines, "value", keep=()), REQUIRED_COLUMNS)
    sales.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def import_header_csv(spark: SparkSession, csv_path: str, output_path: str | None = None) -> DataFrame:
    """Store a CSV with a header line as a typed table and report what each of its columns holds.

    All values of a column decide its type: integer, double (NaN included), timestamp or
    string. Integers beyond 64 bits are stored as decimals of 38 digits, or as text if one is
    longer. An empty field is missing. The report has ``position, column_name, data_type,
    n_values, n_missing``.
    """
    out = output_path or scratch_path(spark, "imported")
    rows = csv.read_text_csv(spark, csv_path)
    report = profiling.text_columns(rows)
    kinds = {r["column_name"]: r["data_type"] for r in report.collect()}
    whole = [c for c, k in kinds.items() if k == "integer"]
    fits = lambda c, kind: F.coalesce(F.bool_and(F.col(f"`{c}`").isNull() | F.col(f"`{c}`").try_cast(kind).isNotNull()), F.lit(True))
    if whole:
        found = rows.agg(*[F.struct(fits(c, "bigint").alias("long"), fits(c, "decimal(38,0)").alias("decimal")).alias(str(i)) for i, c in enumerate(whole)]).first()
        kinds |= {c: "bigint" if f["long"] else "decimal(38,0)" if f["decimal"] else "string" for c, f in zip(whole, found)}
    rows.select(*[F.col(f"`{c}`").try_cast(k).alias(c) for c, k in kinds.items()]).write.mode("overwrite").parquet(out)
    return report


def read_csv_with_header(spark: SparkSession, tables_dir: str, n: int | None = None,
                         output_path: str | None = None) -> DataFrame:
    """Write the landed records as CSV with a header, then read the files by their header.

    Takes the records of all landed lines, or with ``n`` of the first ``n`` in landing
    order; reading takes the column names from the header and infers each column's type.
    """
    out = output_path or scratch_path(spark, "subset-csv")
    lines = price_paid_lines(spark, tables_dir)
    first = lines if n is None else cleaning.first_n_rows(lines, n, extracts.landing_order())
    csv.write_csv(extracts.parse_lines(first).select(*SALES_COLUMNS), out, header=True)
    return csv.read_inferred_csv(spark, out)


def extract_first_n_lines(spark: SparkSession, tables_dir: str, n: int = 200_000,
                          output_path: str | None = None) -> DataFrame:
    """The first ``n`` extract lines in landing order, also written as one text file."""
    out = output_path or scratch_path(spark, "first-lines")
    first = extracts.first_n_lines(price_paid_lines(spark, tables_dir), n)
    first.write.mode("overwrite").parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    csv.write_lines(table, "line", out + "/text", order_by="position")
    return table


# SQL: fields of a line, split at commas outside quotes, with doubled quotes undone.
_FIELDS_SQL = r"""list_transform(
    regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
              WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _typed_price(f: str) -> str:
    return (f"CASE WHEN {f} = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match({f}, '{DECIMAL_PATTERN[1:-1]}') "
            f"THEN TRY_CAST({f} AS DOUBLE) END")


def _typed_date(f: str) -> str:
    return (f"CASE WHEN regexp_full_match({f}, '{DATE_TIME_PATTERN[1:-1]}') "
            f"THEN TRY_CAST(try_strptime({f} || ' +0000', '%Y-%m-%d %H:%M %z') AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({f}, '{DATE_ONLY_PATTERN[1:-1]}') "
            f"THEN TRY_CAST(try_strptime({f} || ' +0000', '%Y-%m-%d %z') AS TIMESTAMPTZ) END")


_PARSED_CTE = f"""parsed AS (
  SELECT file_name, line_no, line, {_FIELDS_SQL} AS f FROM price_paid_lines WHERE trim(line) <> ''
)"""

INGEST_EXTRACT_FILES_SQL = f"""WITH {_PARSED_CTE}
SELECT file_name, line_no, f[1] AS transaction_id, {_typed_price('f[2]')} AS price,
  CAST({_typed_date('f[3]')} AS TIMESTAMP) AS date,
  f[4] AS postcode, f[5] AS property_type, f[6] AS new_property, f[7] AS duration, f[8] AS PAON, f[9] AS SAON,
  f[10] AS street, f[11] AS locality, f[12] AS town, f[13] AS district, f[14] AS county, f[15] AS ppd,
  f[16] AS record_status
FROM parsed"""

CSV_PARSE_REJECTS_SQL = f"""WITH {_PARSED_CTE},
checked AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 16 THEN 'field_count'
         WHEN f[2] IS NOT NULL AND {_typed_price('f[2]')} IS NULL THEN 'price'
         WHEN f[3] IS NOT NULL AND {_typed_date('f[3]')} IS NULL THEN 'date' END AS reason
  FROM parsed
)
SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL"""

EXTRACT_FIRST_N_LINES_SQL = """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY landed_at, file_name, line_no) AS position, line FROM price_paid_lines
) WHERE position <= 200000"""

WRITE_SALES_CSV_SQL = "SELECT " + ", ".join(
    "CAST(date AS TIMESTAMP) AS date" if c == "date" else
    c if c == "price" else f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}"
    for c in SALES_COLUMNS
) + " FROM price_paid"



_COMPLETE_SQL = """transaction_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND date IS NOT NULL
  AND postcode IS NOT NULL AND property_type IS NOT NULL AND new_property IS NOT NULL
  AND duration IS NOT NULL AND street IS NOT NULL AND locality IS NOT NULL AND town IS NOT NULL
  AND district IS NOT NULL AND county IS NOT NULL"""

# SQL: complete records among the typed extract lines (twelve required fields, price not NaN).
COMPLETE_LINE_COUNT_SQL = f"""WITH typed AS ({INGEST_EXTRACT_FILES_SQL})
SELECT count(*) AS n_rows FROM typed
WHERE {_COMPLETE_SQL}"""

# SQL: the complete records among the typed extract lines.
LOAD_REGISTER_SQL = COMPLETE_LINE_COUNT_SQL.replace("count(*) AS n_rows", "* EXCLUDE (file_name, line_no)")

# SQL: different complete lines by county and month, with their mean price.
MONTHLY_COUNTY_PRICES_SQL = f"""WITH typed AS ({INGEST_EXTRACT_FILES_SQL}),
sales AS (
  SELECT DISTINCT ON (line) typed.* FROM typed JOIN price_paid_lines USING (file_name, line_no)
  WHERE {_COMPLETE_SQL}
)
SELECT county, CAST(date_trunc('month', date) AS TIMESTAMP) AS month, count(*) AS n_sales, avg(price) AS mean_price
FROM sales GROUP BY ALL"""
