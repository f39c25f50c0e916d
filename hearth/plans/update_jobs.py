"""Jobs applying monthly change records to the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import extracts, updates
from hearth.operators.frames import union_all
from hearth.plans.common import SALES_SELECT_SQL
from hearth.plans.extract_jobs import CSV_PARSE_REJECTS_SQL, INGEST_EXTRACT_FILES_SQL
from hearth.sales import KEY, SALES_COLUMNS
from hearth.session import scratch_path
from hearth.sources.tables import price_paid, price_paid_lines, price_paid_updates


def latest_update_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change record that counts for each transaction, with its number of batches."""
    latest = updates.latest_updates(price_paid_updates(spark, tables_dir))
    return latest.select("transaction_id", "record_status", "batch_month", "price", "property_type", "n_updates")


def apply_price_paid_updates(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the register as a bucketed table, merge all change records into it in place, read it back."""
    path = table_path or scratch_path(spark, "sales-table")
    updates.create_table(price_paid(spark, tables_dir), path)
    updates.merge_into_table(spark, path, price_paid_updates(spark, tables_dir))
    return updates.read_table(spark, path).select(*SALES_COLUMNS)


def current_register(register: DataFrame, records: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales as they stand, one row per transaction, with ``source`` telling where the record came from.

    A valid change record of the latest batch comes before any of ``records`` (typed extract
    lines, of which the one landed last counts), and these before ``register``. Sales last
    deleted are absent. All sources meet in one grouped maximum, whose partial results merge
    copies of a sale before they are shuffled.
    """
    record = F.struct(*[c for c in SALES_COLUMNS if c != KEY])
    nowhere = F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")
    ranked = [
        register.select(KEY, record.alias("record"), F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("at"), *nowhere).alias("order")),
        records.select(KEY, record.alias("record"), F.struct(F.lit(1).alias("rank"), F.col("landed_at").alias("at"), "file_name", F.col("line_no").cast("long").alias("line_no")).alias("order")),
        updates.valid_updates(changes).select(KEY, record.alias("record"), F.struct(F.lit(2).alias("rank"), F.col(updates.BATCH).alias("at"), *nowhere).alias("order")),
    ]
    latest = union_all(ranked).groupBy(KEY).agg(F.max_by(F.struct("record", "order.rank"), "order").alias("last"))
    source = F.element_at(F.array(*map(F.lit, ("register", "extract", "update"))), F.col("last.rank") + 1)
    return latest.select(KEY, "last.record.*", source.alias("source")).where("NOT (source = 'update' AND record_status = 'D')")


def refresh_register(spark: SparkSession, tables_dir: str, output_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write the register brought up to date from landed extract files and monthly change records.

    Extract lines that fail to parse or name no transaction go to the quarantine table, with the reason.
    """
    out = output_path or scratch_path(spark, "current-register")
    rejects, passed = extracts.split_unusable(price_paid_lines(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "left-out-lines"))
    records = extracts.parse_lines(passed, keep=("file_name", "line_no", "landed_at"))
    current_register(price_paid(spark, tables_dir), records, price_paid_updates(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# SQL: the latest valid change record per transaction.
LATEST_CTE = """valid AS (SELECT * FROM price_paid_updates WHERE record_status IN ('A', 'C', 'D')),
latest AS (
  SELECT *, count(DISTINCT batch_month) OVER (PARTITION BY transaction_id) AS n_updates FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_month DESC) = 1
)"""

LATEST_UPDATE_PER_TRANSACTION_SQL = f"""WITH {LATEST_CTE}
SELECT transaction_id, record_status, CAST(batch_month AS TIMESTAMP) AS batch_month, price, property_type, n_updates
FROM latest"""

_COLS = ", ".join(SALES_COLUMNS)

APPLY_PRICE_PAID_UPDATES_SQL = f"""WITH {LATEST_CTE},
base AS (SELECT DISTINCT {_COLS} FROM price_paid),
merged AS (
  SELECT {_COLS} FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
  UNION ALL
  SELECT {_COLS} FROM latest WHERE record_status <> 'D'
)
SELECT {SALES_SELECT_SQL} FROM merged"""

REFRESH_REGISTER_SQL = f"""WITH {LATEST_CTE},
typed AS ({INGEST_EXTRACT_FILES_SQL}),
rejects AS ({CSV_PARSE_REJECTS_SQL}),
records AS (
  SELECT typed.*, landed_at FROM typed JOIN price_paid_lines USING (file_name, line_no) ANTI JOIN rejects USING (file_name, line_no)
  WHERE transaction_id IS NOT NULL
),
landed AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1),
merged AS (
  SELECT {_COLS}, 'update' AS source FROM latest WHERE record_status <> 'D'
  UNION ALL SELECT {_COLS}, 'extract' FROM landed ANTI JOIN latest USING (transaction_id)
  UNION ALL SELECT DISTINCT {_COLS}, 'register' FROM price_paid ANTI JOIN latest USING (transaction_id) ANTI JOIN landed USING (transaction_id)
)
SELECT {SALES_SELECT_SQL}, source FROM merged"""
