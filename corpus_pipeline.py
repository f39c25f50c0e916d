"""Cleaning a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored
before the next stage reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import bpe, decontamination, quality, repeats, simhash
from hearth.llm.jobs import byte_bpe_path
from hearth.llm.texts import column, unused, without
from hearth.session import scratch_path
from hearth.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.drop_poor_documents(docs, read_table(spark, tables_dir, "labels"), "doc_id", "text", "source", "lang", "quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 13 or more words that an earlier document has; documents of nothing else go."""
    return repeats.drop_repeated_passages(docs, "doc_id", "text", min_words=13)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that share 10 words in a row with a benchmark item; documents of nothing else go."""
    return decontamination.remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), "text", "item_id", "text", n=10)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token ids, ready for training, each decoded again to compare it with its text.

    Columns of ``docs`` that are called like the new ones give way to them.

    ``decoded_sha256`` is the digest of the decoded text; ``restored`` tells whether that is the text.
    """
    kept, digest = without(docs.columns, ["text", "token_ids", "n_tokens", "decoded_text", "decoded_sha256", "restored"]), unused("text_sha256", docs.columns)
    digested = docs.withColumn(digest, F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    decoded = (bpe.encode_texts(digested, "text", byte_bpe_path(), [*kept, digest], decoded=True)
               .withColumn("decoded_sha256", F.sha2("decoded_text", 256)))
    return decoded.select(*[column(c) for c in kept], "token_ids", "n_tokens", "decoded_sha256", (F.col("decoded_sha256") == F.col(digest)).alias("restored"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmarks", cut_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's rows are written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
