"""Streaming ingest of landed extract lines: typed records, quarantine, running counts and scoring.

Source: a landing folder receiving one Parquet file of extract lines
(``file_name, line_no, line, landed_at``) per landed CSV extract. Files are
taken in arrival order, ``files_per_trigger`` at a time or, without that, as many as
make up a micro-batch of ``BATCH_SIZE``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearth.functions.dates import utc_month
from hearth.operators.cleaning import drop_incomplete
from hearth.operators.extracts import parse_lines, split_rejects
from hearth.sales import LINES_SCHEMA, REQUIRED_COLUMNS


#: Bytes of Parquet that a micro-batch takes, if no number of files is given. Each one has a fixed cost, so small files are taken together.
BATCH_SIZE = 1024 * 1024 * 1024


def landed_files(spark: SparkSession, schema: StructType, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a landing folder as a stream, in arrival order."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)


def line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines as a stream."""
    return landed_files(spark, LINES_SCHEMA, landing_dir, files_per_trigger)


def _start(df: DataFrame, checkpoint: str, available_now: bool, path: str | None = None,
           fmt: str = "parquet") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append").format(fmt)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(path)


def _start_report(report: DataFrame, checkpoint: str, available_now: bool, path: str) -> StreamingQuery:
    """Overwrite the small table at ``path`` with the whole of ``report`` after each micro-batch."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    w = report.writeStream.option("checkpointLocation", checkpoint).outputMode("complete").foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append typed records of every landed line to the Parquet table at ``table_path``.

    The file sink records committed batches, so a restart neither loses nor
    repeats a file.
    """
    typed = parse_lines(line_stream(spark, landing_dir, files_per_trigger))
    return _start(typed, checkpoint, available_now, table_path)


def start_quarantine(spark: SparkSession, landing_dir: str, quarantine_path: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append lines that fail to parse cleanly, with their reason, to the quarantine table."""
    rejects, _passed = split_rejects(line_stream(spark, landing_dir, files_per_trigger))
    return _start(rejects, checkpoint, available_now, quarantine_path)


def start_complete_count(spark: SparkSession, landing_dir: str, count_path: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``n_rows``, the running count of complete records, in a one-row table.

    The count is streaming state in the checkpoint; after each micro-batch the
    current total overwrites the one-row table.
    """
    typed = parse_lines(line_stream(spark, landing_dir, files_per_trigger))
    counts = drop_incomplete(typed, REQUIRED_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return _start_report(counts, checkpoint, available_now, count_path)


def start_monthly_prices(spark: SparkSession, landing_dir: str, report_path: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``county, month, n_sales, mean_price`` of the complete records up to date.

    Records change their month however late they land, so there is no watermark. A line that
    lands again, in whatever file, counts once; for that the checkpoint holds a digest of every
    complete line. The table has one row per county and month and is written anew after each
    micro-batch.
    """
    lines = line_stream(spark, landing_dir, files_per_trigger).withColumn("line_digest", F.unhex(F.sha2("line", 256)))
    sales = drop_incomplete(parse_lines(lines, keep=("line_digest",)), REQUIRED_COLUMNS).dropDuplicates(["line_digest"])
    report = sales.groupBy("county", utc_month().alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("mean_price"))
    return _start_report(report, checkpoint, available_now, report_path)


def start_scoring(spark: SparkSession, landing_dir: str, model_path: str, output_path: str, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score complete records of newly landed lines with a saved property-type classifier.

    Appends ``file_name, line_no, transaction_id, property_type, predicted_label``.
    """
    model = PipelineModel.load(model_path)
    typed = parse_lines(line_stream(spark, landing_dir, files_per_trigger))
    scored = model.transform(drop_incomplete(typed, REQUIRED_COLUMNS))
    out = scored.select("file_name", "line_no", "transaction_id", "property_type", "predicted_label")
    return _start(out, checkpoint, available_now, output_path)
