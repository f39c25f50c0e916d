"""Change records: picking the update that counts, and merging updates into a stored table.

A change record adds (A), replaces (C) or deletes (D) one sale. For each
transaction only the valid record of the latest batch counts.

The stored sales table is Parquet, split into buckets by a hash of the
transaction id. A merge writes the latest updates by bucket to a new folder;
readers join them with the bucket's sales on the key. Once a bucket's updates
exceed a share of its rows, both are joined and written anew, so a small batch
costs what it holds and not what the table holds. A manifest beside the data
names the folders in which each bucket is current; one small file added to it
last makes the whole merge visible at once. A merge that stops earlier leaves
the table as it was. Earlier folders stay readable for whoever has them open;
none is deleted here.

Each stored row keeps the batch month that produced it, and deletes leave a
tombstone, so an update never overrides a later batch already applied and
replaying a batch changes nothing. One merge at a time may run on a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.frames import union_all
from hearth.sales import KEY, SALES_COLUMNS, SALES_SCHEMA, VALID_STATUSES
from hearth.session import shuffles_freed

BATCH = "batch_month"
APPLIED = "_batch_month"
DELETED = "_deleted"
BUCKET = "bucket"
# Bucket count bounds and the input size one bucket is sized for, when the
# count is chosen from the data.
MIN_BUCKETS, MAX_BUCKETS = 8, 8192
BUCKET_BYTES = 1024 * 1024 * 1024
STORED_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField(APPLIED, T.TimestampType()),
                              T.StructField(DELETED, T.BooleanType()), T.StructField(BUCKET, T.IntegerType())])
# Up to so many buckets, each task writes to all of them; more are gathered first, for fewer files.
FEW_BUCKETS = 16
# A bucket is written anew when it has more stored updates than this share of its rows.
UPDATES_SHARE = 0.25
# One row per bucket and merge: the folder that holds the bucket from that version on, or updates to it.
MANIFEST_SCHEMA = "version long, n_buckets int, bucket int, folder string, n_rows long, updates boolean"


def bucket_of(key: Column, n_buckets: int) -> Column:
    """Stable hash bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def valid_updates(updates: DataFrame, status: str = "record_status") -> DataFrame:
    """Change records whose status is exactly A, C or D; anything else is ignored."""
    return updates.filter(F.col(status).isin(*VALID_STATUSES))


def latest_updates(updates: DataFrame, columns: Sequence[str] = SALES_COLUMNS, key: str = KEY,
                   order: str = BATCH) -> DataFrame:
    """The valid record of the latest batch per key, with ``n_updates`` distinct batches.

    One shuffle keyed on the transaction id, with map-side partial aggregation:
    copies of a record collapse before they are shuffled, so a key with very
    many copies does not overload one task. The distinct batches of a key are
    kept as a set, bounded by the number of monthly batches. Copies within a
    batch are identical, so which one wins does not matter.
    """
    rec = F.struct(*[F.col(c) for c in columns if c != key], F.col(order))
    agg = valid_updates(updates).groupBy(key).agg(
        F.max_by(rec, F.col(order)).alias("_u"), F.size(F.collect_set(order)).cast("bigint").alias("n_updates"))
    return agg.select(key, "_u.*", "n_updates")


def _plan_bytes(df: DataFrame) -> int | None:
    """Estimated size of ``df`` from the optimizer's statistics, or None when unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return None if size >= 1 << 60 else size


def _manifest(spark: SparkSession, path: str) -> tuple[int, int, dict[int, list[Row]]]:
    """Latest version, bucket count and the current entries of each bucket: its rows, if any, then updates by version."""
    entries = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest").orderBy("version").collect()
    current: dict[int, list[Row]] = {}
    for e in entries:
        if e["bucket"] is not None:
            current[e["bucket"]] = [*current.get(e["bucket"], []), e] if e["updates"] else [e]
    return entries[-1]["version"], max(e["n_buckets"] for e in entries), current


def _publish(spark: SparkSession, path: str, version: int, n_buckets: int, sizes: Mapping[int, int], folder: str, updates: bool = False) -> None:
    """Make ``folder`` current for the buckets of ``sizes``, or add its updates to them, by adding one file to the manifest."""
    entries = [(version, n_buckets, b, folder, n, updates) for b, n in sizes.items()] or [(version, n_buckets, None, None, None, None)]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/manifest")


def _write_buckets(rows: DataFrame, path: str, n_buckets: int) -> tuple[str, dict[int, int]]:
    """Write rows by bucket to a new folder of the table; returns its name and the rows of each bucket.

    Rebalancing splits a large bucket over several tasks and files by its real size.
    """
    folder = f"data-{uuid.uuid4().hex[:12]}"
    rows = rows.select(*STORED_SCHEMA.names)
    rows = rows if n_buckets <= FEW_BUCKETS else rows.hint("rebalance", BUCKET)
    with shuffles_freed(rows.sparkSession):
        rows.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
        written = rows.sparkSession.read.schema(STORED_SCHEMA).parquet(f"{path}/{folder}")
        return folder, {r[BUCKET]: r["count"] for r in written.groupBy(BUCKET).count().collect()}


def _read_folders(spark: SparkSession, path: str, entries: Sequence[Row]) -> DataFrame:
    """Stored rows of manifest entries, tombstones included."""
    if not entries:
        return spark.createDataFrame([], STORED_SCHEMA).drop(BUCKET)
    stored = T.StructType([f for f in STORED_SCHEMA.fields if f.name != BUCKET])
    return spark.read.schema(stored).parquet(*[f"{path}/{e['folder']}/{BUCKET}={e['bucket']}" for e in entries])


def _read_buckets(spark: SparkSession, path: str, buckets: Mapping[int, Sequence[Row]], key: str = KEY) -> DataFrame:
    """The current rows of the given buckets, tombstones included: stored rows joined with the latest stored update of each key."""
    entries = [e for b in sorted(buckets) for e in buckets[b]]
    rows = _read_folders(spark, path, [e for e in entries if not e["updates"]])
    versions = sorted({e["version"] for e in entries if e["updates"]})
    if not versions:
        return rows
    # of updates from the same batch month, those merged last count
    stored = union_all([_read_folders(spark, path, [e for e in entries if e["updates"] and e["version"] == v]).withColumn("_version", F.lit(v))
                        for v in versions])
    values = [c for c in rows.columns if c != key]
    latest = stored.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(APPLIED, "_version")).alias("_u")).withColumnRenamed(key, "_key")
    joined = rows.join(latest, rows[key] == latest["_key"], "full_outer")
    take = F.col("_key").isNotNull() & (F.col(APPLIED).isNull() | (F.col(f"_u.{APPLIED}") >= F.col(APPLIED)))
    return joined.select(*[F.when(take, F.col("_key") if c == key else F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) for c in rows.columns])


def create_table(base: DataFrame, path: str, n_buckets: int | None = None, key: str = KEY) -> int:
    """Store ``base``, reduced to one record per key, as a table of key buckets at the unused ``path``.

    Without ``n_buckets`` the count follows the input size (about one bucket
    per ``BUCKET_BYTES``). The count is recorded with the table; returns it.
    """
    if n_buckets is None:
        size = _plan_bytes(base)
        n_buckets = MIN_BUCKETS if size is None else max(MIN_BUCKETS, min(MAX_BUCKETS, size // BUCKET_BYTES))
    spark, n_buckets = base.sparkSession, int(n_buckets)
    rows = base.select(*SALES_COLUMNS).dropDuplicates([key])
    rows = rows.withColumn(APPLIED, F.lit(None).cast("timestamp")).withColumn(DELETED, F.lit(False))
    folder, sizes = _write_buckets(rows.withColumn(BUCKET, bucket_of(F.col(key), n_buckets)), path, n_buckets)
    _publish(spark, path, 0, n_buckets, sizes, folder)
    return n_buckets


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The live records of a stored table (tombstones removed), 16 columns."""
    return _read_buckets(spark, path, _manifest(spark, path)[2]).filter(~F.col(DELETED)).select(*SALES_COLUMNS)


def merge_into_table(spark: SparkSession, path: str, updates: DataFrame, key: str = KEY) -> int:
    """Apply change records to the stored table at ``path``; returns the number of buckets changed.

    Invalid statuses are ignored. For each key the latest valid update wins
    unless the stored record came from a later batch.
    """
    version, n_buckets, _ = _manifest(spark, path)
    latest = latest_updates(updates).withColumn(APPLIED, F.col(BATCH)).withColumn(DELETED, F.col("record_status") == "D")
    folder, sizes = _write_buckets(latest.withColumn(BUCKET, bucket_of(F.col(key), n_buckets)), path, n_buckets)
    if not sizes:
        return 0
    _publish(spark, path, version + 1, n_buckets, sizes, folder, True)
    _, _, current = _manifest(spark, path)
    full = {b: current[b] for b in sizes
            if sum(e["n_rows"] for e in current[b] if e["updates"]) > UPDATES_SHARE * sum(e["n_rows"] for e in current[b] if not e["updates"])}
    if full:
        merged = _read_buckets(spark, path, full).withColumn(BUCKET, bucket_of(F.col(key), n_buckets))
        folder, merged_sizes = _write_buckets(merged, path, n_buckets)
        _publish(spark, path, version + 2, n_buckets, merged_sizes, folder)
    return len(sizes)
