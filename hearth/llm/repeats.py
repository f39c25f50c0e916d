"""Passages that documents repeat from earlier ones, found by seed and extend.

Seeds are winnowed anchors: of every window of ``min_words`` words, the short word
sequence with the least hash. Neighbouring windows mostly have the same anchor, and equal
windows always do, so documents are joined on their few anchors first. From an anchor that
several documents share the match extends both ways over all windows that have it, each
compared by its own hash, and the windows that an earlier document has merge into maximal
repeats. Popular anchors and windows are reduced to their
smallest document before they are shuffled, and no pairs of documents are formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import WordHashes, column, gram_hashes, map_texts, running_least, stored, unused
from hearth.session import shuffles_freed


def anchors_of_windows(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """For every window of ``min_words`` words its anchor: the least hash of the short word sequences inside it."""
    size = max(1, min_words // 2 - 1)
    return running_least(gram_hashes(hashes, size), min_words - size + 1)


def candidate_windows(hashes: np.ndarray, shared: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``min_words`` words whose anchors are among ``shared``."""
    anchors = anchors_of_windows(hashes, min_words)
    runs = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else np.empty(0, np.int64)
    starts = np.flatnonzero(np.repeat(np.isin(anchors[runs], shared), np.diff(runs, append=len(anchors))))
    return starts, gram_hashes(hashes, min_words)[starts]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` start and end; the same words as ``text.split()`` gives."""
    letters = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = (letters != 32) & ((letters < 9) | (letters > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``repeat_id, repeat_text, starts``: by document id and text hash, where windows start that a smaller id has."""
    spark, hashes = docs.sparkSession, WordHashes()
    texts = docs.where(column(id_col).isNotNull()).select(column(id_col).alias("repeat_id"), column(text_col).alias("text"))

    def anchors(column_of_texts):
        return ([np.unique(anchors_of_windows(hashes.of((t or b"").split()), min_words)).view(np.int64) for t in column_of_texts],)

    def windows(column_of_texts, shared):
        found = [candidate_windows(hashes.of((t or b"").split()), np.array(s, np.int64).view(np.uint64), min_words)
                 for t, s in zip(column_of_texts, shared)]
        return [f[0] for f in found], [f[1].view(np.int64) for f in found]

    def several(df: DataFrame, key: str) -> DataFrame:
        """Keys of more than one document, with the smallest. They are stored, so that a join can split the rows of a common key."""
        return stored(df.groupBy(key).agg(F.min("repeat_id").alias("first_id"), F.max("repeat_id").alias("last_id")).where(
            "first_id < last_id").select(F.col(key).alias("key"), "first_id"), f"shared-{key}s")

    with shuffles_freed(spark):
        # stored, since both sides of the join below read them and hashing every word again costs more than reading
        seeds = stored(map_texts(texts, "text", {"anchors": "array<long>"}, anchors, ["repeat_id"]), "seeds").select(
            "repeat_id", F.explode("anchors").alias("anchor"))
        shared = stored(seeds.join(several(seeds, "anchor"), F.col("anchor") == F.col("key")).groupBy("repeat_id").agg(
            F.collect_list("anchor").alias("shared")), "anchors")
        seeded = texts.join(shared, "repeat_id").withColumn("repeat_text", F.xxhash64("text"))
        spread = stored(map_texts(seeded, "text", {"starts": "array<int>", "windows": "array<long>"}, windows,
                                  ["repeat_id", "repeat_text"], beside=["shared"]), "windows")
        each = spread.select("repeat_id", "repeat_text", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
            "repeat_id", "repeat_text", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
        later = each.join(several(each, "window"), (F.col("window") == F.col("key")) & (F.col("repeat_id") > F.col("first_id")))
        return stored(later.groupBy("repeat_id", "repeat_text").agg(F.collect_set("start").alias("starts")), "repeats")


def cut_repeats(docs: DataFrame, id_col: str, text_col: str, keep: list[str], min_words: int = 13) -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes if it lies in a run of ``min_words`` words that also occurs in a document
    with a smaller id; all comparisons are made on the given texts. White space around a
    cut stays. Texts that are null (which they stay) or shorter have no such run, and rows without an id
    neither lose words nor make others lose any. Repeated rows have one id and keep both.
    """
    found = repeated_windows(docs, id_col, text_col, min_words)
    repeat_id, repeat_text, starts = names = [unused(c, docs.columns) for c in found.columns]
    joined = docs.join(found.toDF(*names), (column(id_col) == F.col(repeat_id)) & (F.xxhash64(column(text_col)) == F.col(repeat_text)), "left")

    def cut(texts, starts):
        counts, removed, kept = [], [], []
        for text, places in zip(texts, starts):
            if text is None:
                counts.append(0)
                removed.append(0)
                kept.append(None)
                continue
            (first_at, end_at), gone = word_spans(text), 0
            if places:
                places, parts, at = sorted(places), [], 0
                breaks = [0, *(i for i in range(1, len(places)) if places[i] > places[i - 1] + min_words), len(places)]
                for a, b in zip(breaks, breaks[1:]):
                    first, last = places[a], places[b - 1] + min_words - 1
                    parts.append(text[at:first_at[first]])
                    at, gone = end_at[last], gone + last - first + 1
                text = b"".join([*parts, text[at:]])
            counts.append(len(first_at))
            removed.append(gone)
            kept.append(text.decode("utf-8", "replace"))
        return counts, removed, kept

    return map_texts(joined, text_col, {"n_words": "long", "n_removed": "long", "kept_text": "string"}, cut, keep, beside=[starts])


def drop_repeated_passages(docs: DataFrame, id_col: str, text_col: str, min_words: int = 13) -> DataFrame:
    """``docs`` with the passages that ``cut_repeats`` finds cut out of their texts; documents of nothing else are dropped."""
    others = F.struct(*[column(c) for c in docs.columns if c != text_col]).alias("row")
    cut = cut_repeats(docs.select(others, column(id_col).alias("id"), column(text_col).alias("text")), "id", "text", ["row"], min_words)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.select("row.*", F.col("kept_text").alias(text_col)).select(*[column(c) for c in docs.columns])
