"""Removal of benchmark passages from training documents.

Benchmark texts become a set of normalised word windows that every task holds.
Documents are scanned once, or once per part of a large benchmark: rolling hashes of their windows are looked up in the set,
each hit is confirmed on the words themselves, and the words it covers are marked.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import WordHashes, column, gram_hashes, map_texts, without
from hearth.session import scratch_path

#: Bytes to words: A-Z lower-cased, ASCII other than letters and digits to spaces, the rest kept.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of benchmark text whose windows every task holds at once, in about 40 times the memory;
#: a larger benchmark takes several scans.
SCAN_BYTES = 8 << 20


class Windows:
    """The benchmark's word windows: by length the sorted hashes, and the items by the window's words."""

    def __init__(self, items: list[tuple], n: int):
        self.items: dict[bytes, frozenset] = {}
        lengths: dict[int, set[bytes]] = {}
        for item, text in items:
            words = (text or "").encode().translate(NORMAL).split()
            size, own = min(n, len(words)), frozenset([item])
            for i in range(len(words) - size + 1 if words else 0):
                window = b" ".join(words[i:i + size])
                known = self.items.get(window)
                self.items[window] = known | own if known else own
                lengths.setdefault(size, set()).add(window)
        hashes = WordHashes()
        self.hashes = {size: np.unique(np.concatenate([gram_hashes(hashes.of(w.split(b" ")), size) for w in windows]))
                       for size, windows in lengths.items()}

    def scan(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words lie in an occurring window, and the items that have one."""
        hit, items = np.zeros(len(words), bool), set()
        for size, known in self.hashes.items():
            grams = gram_hashes(hashes, size)
            at = np.searchsorted(known, grams)
            at[at == len(known)] = 0
            for i in np.flatnonzero(known[at] == grams):
                if found := self.items.get(b" ".join(words[i:i + size])):
                    hit[i:i + size] = True
                    items |= found
        return hit, items


def without_words(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` less each run of hit words and what stands between them."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    kept, at = [], 0
    for first, last in zip(edges[::2], edges[1::2] - 1):
        kept.append(text[at:spans[first][0]])
        at = spans[last][1]
    return b"".join([*kept, text[at:]])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
                   keep: list[str], n: int = 10, clean: bool = False, scan_bytes: int = SCAN_BYTES) -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``n_hit`` and ``hit_items`` (ids as sorted strings) of each document.

    A window is ``n`` consecutive words of a benchmark item, or all of a shorter item.
    ``n_hit`` counts the document's words inside any occurrence of a window. With
    ``clean`` also ``clean_text``, the text without those passages. Null or blank texts
    have no words; items without an id hit but are not listed. Every task holds the windows
    of ``scan_bytes`` of benchmark text. A larger benchmark is scanned for in parts, and the
    documents are stored with what each part hit before the next.
    """
    items = benchmark.select(column(item_col).cast("string").alias("item"), column(item_text_col).alias("text")).where("text is not null").distinct()
    n_parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // scan_bytes)
    own = without(keep, [text_col])
    marks = ["hit_at", "hit_so_far"]
    while without(marks, docs.columns) != marks:
        marks = [f"{m}_" for m in marks]
    hashes = WordHashes()

    def scan_for(part: int):
        """A scan of texts for one part of the benchmark, on top of what earlier parts hit."""
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in rows], n))

        def scan(texts, hit_before=None, items_before=None):
            nothing = [()] * len(texts)
            for text, places, known in zip(texts, hit_before or nothing, items_before or nothing):
                words = (text or b"").translate(NORMAL).split()
                hit, found = shared.value.scan(words, hashes.of(words))
                hit[list(places)] = True
                yield text, hit, sorted({i for i in found if i is not None}.union(known))

        return scan

    for part in range(n_parts - 1):
        scan = scan_for(part)

        def mark(*columns, scan=scan):
            found = list(scan(*columns))
            return [np.flatnonzero(hit) for _, hit, _ in found], [ids for _, _, ids in found]

        path = scratch_path(docs.sparkSession, "benchmark-hits")
        map_texts(docs, text_col, dict(zip(marks, ("array<int>", "array<string>"))), mark, [*own, text_col],
                  beside=marks if part else []).write.parquet(path)
        docs = docs.sparkSession.read.parquet(path)
    scan = scan_for(n_parts - 1)

    def compute(*columns):
        counts, hits, ids, cleaned = [], [], [], []
        for text, hit, found in scan(*columns):
            counts.append(len(hit))
            hits.append(int(hit.sum()))
            ids.append(found)
            if clean:
                cleaned.append(without_words(text, hit).decode("utf-8", "replace") if hit.any() else text and text.decode("utf-8", "replace"))
        return (counts, hits, ids, cleaned) if clean else (counts, hits, ids)

    result = {"n_words": "long", "n_hit": "long", "hit_items": "array<string>", **({"clean_text": "string"} if clean else {})}
    return map_texts(docs, text_col, result, compute, keep, beside=marks if n_parts > 1 else [])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str,
                              item_text_col: str, n: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; documents of nothing else are dropped."""
    rows = docs.select(F.struct(*[column(c) for c in docs.columns if c != text_col]).alias("row"), column(text_col).alias("text"))
    found = benchmark_hits(rows, benchmark, "text", item_col, item_text_col, ["row"], n, clean=True)
    left = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    return left.select("row.*", F.col("clean_text").alias(text_col)).select(*[column(c) for c in docs.columns])
