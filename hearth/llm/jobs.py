"""Jobs over whole tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    bpe, chat, decontamination, licences, line_rules, neighbours, periodic_runs, quality, repeats, simhash, spelling_variants,
    token_counts, toxicity,
)
from hearth.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def byte_bpe_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one (ids divisible by 50), by cosine."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding", k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its own shape and from its source and the source's languages."""
    return quality.score_quality(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), "doc_id", "text",
                                 host_col="source", path_col="lang", label_col="quality", keep=["doc_id"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 or more words that an earlier one has are cut out."""
    found = repeats.cut_repeats(_documents(spark, tables_dir), "doc_id", "text", ["doc_id"], min_words=13)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_without_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside 10-word benchmark passages, and the benchmark items they come from."""
    found = decontamination.benchmark_hits(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"),
                                           "text", "item_id", "text", ["doc_id"], n=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    return toxicity.score_toxicity(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), "doc_id", "text", "toxic")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is a copy of, and the licences that its lines and paragraphs state."""
    return licences.scan_licences(_documents(spark, tables_dir), "text", ["doc_id"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and near-duplicate component (3-word shingles, at most 3 differing bits)."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), "doc_id", "text", shingle_words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's BPE token ids and of the text decoded from them."""
    texts = bpe.encode_texts(_documents(spark, tables_dir), "text", byte_bpe_path(), ["doc_id"], decoded=True)
    return texts.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and BPE tokens of every document, and whether it has over 512 tokens."""
    return token_counts.with_token_counts(_documents(spark, tables_dir), "text", byte_bpe_path(), ["doc_id"], limit=512)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation's turns and loss text, read back from its formatted text."""
    records = chat.conversation_records(conversations, "conv_id", "turn", "role", "text")
    written = chat.format_chats(records, "record", ["conv_id"])
    turns, loss = chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("formatted"), F.col("loss_lengths"))
    read = written.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def documents_by_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's words and lines, and whether enough of it is left once its bad lines are gone."""
    judged = line_rules.clean_lines(_documents(spark, tables_dir), "text", ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def word_variants(documents: DataFrame) -> DataFrame:
    """The words of all texts, each with its more frequent spelling and the last one that such steps lead to."""
    found = spelling_variants.spelling_variants(documents, "text", min_letters=5, min_count=3, ratio=2)
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def documents_runs(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs of 12 or more words: their number, the longest, and digests of all and of the collapsed text."""
    found = periodic_runs.with_periodic_runs(documents, "text", ["doc_id"], min_words=12)
    runs = F.arrays_zip("run_starts", "run_lengths", "run_periods")
    line = lambda r: F.concat_ws(",", r["run_starts"], r["run_lengths"], r["run_periods"])
    order = F.transform(runs, lambda r: F.struct(r["run_lengths"].alias("length"), (-r["run_starts"]).alias("before"), (-r["run_periods"]).alias("shorter")))
    longest = found.select("doc_id", F.size("run_starts").cast("long").alias("n_runs"), F.array_max(order).alias("top"),
                           F.sha2(F.array_join(F.transform(runs, lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
                           F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    period = -F.col("top.shorter")
    return longest.select("doc_id", "n_runs", (-F.col("top.before")).alias("start"), F.col("top.length").alias("length"), period.alias("period"),
                          F.floor(F.col("top.length") * 1000 / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
