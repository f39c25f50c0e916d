"""Groups of spelling variants: words one letter apart, found in a trie of letter counts.

Each word is described by how often it has letters of successive groups. If two words are
one inserted, deleted or replaced letter apart, one count may be one higher and one count one
lower, and all others are equal. The words stand in a trie with one level per letter
group; a depth-first search spends that surplus and deficit on its way down, and the words at the
leaves it reaches are verified letter by letter. The upper levels are the key by which Spark
deals the words out: each word stays in its own node and is sent as a query to the nodes
that its budget can reach. The key takes as many letter groups as keep every node small.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import column
from hearth.session import checkpoint_dir

#: Letters from A to Z in any case and from U+00C0 to U+00FF.
WORD = "[A-Za-z\u00C0-\u00FF]+"
#: The letter groups in the order of the trie's levels; all other letters are the last group.
LETTER_GROUPS = ("e", "a", "n", "t", "i", "h", "o", "r", "s", "d", "l", "u", "c", "m", "gj", "bp", "fv", "wk", "yqxz")
#: The change of a count that a query may meet next, by how much of its budget it has spent: a surplus, then a deficit, then none.
NEXT_CHANGE = np.array([1, -1, 0])
#: Words that a node of the trie may have before one more level becomes part of the key.
NODE_WORDS = 20_000
#: Letters of candidate pairs compared at once.
BATCH_LETTERS = 1 << 20


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, A to Z taken as lower case.

    Spark finds and counts the words itself, so that texts made in Python need no second Python worker.
    """
    found = docs.select(F.explode(F.regexp_extract_all(column(text_col), F.lit(WORD), F.lit(0))).alias("found"))
    # lower() would also change letters such as É, so it is only for words of A to Z, whose letters are one byte each
    plain = F.octet_length("found") == F.char_length("found")
    word = F.when(plain, F.lower("found")).otherwise(F.translate("found", ascii_uppercase, ascii_lowercase))
    return found.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def letter_counts(word):
    """The counts of each letter group in a word."""
    size = F.char_length(word)
    named = [size - F.char_length(F.translate(word, letters, "")) for letters in LETTER_GROUPS]
    return F.array(*named, F.char_length(F.translate(word, "".join(LETTER_GROUPS), "")))


def reachable_nodes(counts, depth: int):
    """The first ``depth`` counts of words that may be near: the same, one higher, or one higher and a later one lower.

    Of two near words only one finds the other this way; if one is longer, it is the one found.
    """
    changes = [{}, *({i: 1} for i in range(depth)), *({i: 1, j: -1} for i, j in combinations(range(depth), 2))]
    nodes = [F.array(*[counts[i] + change.get(i, 0) for i in range(depth)]) for change in changes]
    return F.filter(F.array(*nodes), lambda node: F.array_min(node) >= 0)


class Trie:
    """Words (as Latin-1) under their letter counts, both sorted by these counts."""

    def __init__(self, words: list[str], counts: np.ndarray):
        order = np.lexsort(counts.T[::-1])
        self.order, self.counts = order, counts[order]
        self.letters, self.begins = joined_letters([words[i] for i in order])

    def near_words(self, words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: a query, and a word of the trie one letter from it that a surplus first leads to."""
        asked, begins = joined_letters(words)
        asked_counts = np.ascontiguousarray(counts.T)
        waiting, found = {}, []

        def verify(size: int):
            """Compare candidates of ``size`` letters with their queries, which are as long or one shorter."""
            queries, nodes, spent = (np.concatenate(part) for part in zip(*waiting.pop(size)["pairs"]))
            for at in range(0, len(queries), max(1, BATCH_LETTERS // size)):
                part = slice(at, at + max(1, BATCH_LETTERS // size))
                q, w, s = queries[part], nodes[part], spent[part]
                for shorter in (False, True):
                    mine = np.flatnonzero((s == 1) == shorter)
                    long = self.letters[self.begins[w[mine], None] + np.arange(size)]
                    short = asked[begins[q[mine], None] + np.arange(size - shorter)]
                    if shorter:
                        before = np.cumprod(long[:, :-1] == short, axis=1, dtype=bool).sum(1)
                        after = np.cumprod((long[:, 1:] == short)[:, ::-1], axis=1, dtype=bool).sum(1)
                        near = before + after >= size - 1
                    else:
                        differ = long != short
                        first = differ.argmax(1), np.arange(len(mine))
                        # letters of one group leave all counts equal: either word finds the other, so one of them is kept
                        near = (differ.sum(1) == 1) & ((s[mine] == 2) | (short[first[::-1]] < long[first[::-1]]))
                    found.append((q[mine[near]], w[mine[near]]))

        def visit(low: int, high: int, level: int, live: np.ndarray, spent: np.ndarray):
            """Search the words from ``low`` to ``high``, equal before ``level``; ``spent`` is how much of its budget a query has spent."""
            first, last = self.counts[low], self.counts[high - 1]
            apart = np.flatnonzero(first[level:] != last[level:])
            fork = level + apart[0] if len(apart) else len(first)
            for at in range(level, fork):
                change = first[at] - asked_counts[at][live]
                fits = (change == 0) | (change == np.take(NEXT_CHANGE, spent))
                live, spent = live[fits], (spent + np.abs(change))[fits]
                if not len(live):
                    return
            if fork == len(first):
                size = int(first.sum())
                held = waiting.setdefault(size, {"pairs": [], "n": 0})
                held["pairs"].append((np.repeat(live, high - low), np.tile(np.arange(low, high), len(live)), np.repeat(spent, high - low)))
                held["n"] += len(live) * (high - low)
                if held["n"] * size > BATCH_LETTERS:
                    verify(size)
                return
            values = self.counts[low:high, fork]
            cuts = [low, *(low + 1 + np.flatnonzero(values[1:] != values[:-1])), high]
            for a, b in zip(cuts, cuts[1:]):
                visit(a, b, fork, live, spent)

        visit(0, len(self.counts), 0, np.arange(len(words)), np.zeros(len(words), np.int64))
        for size in list(waiting):
            verify(size)
        queries, nodes = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return queries, self.order[nodes]


def joined_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words in a row, and where each word begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.cumsum(sizes) - sizes


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words of ``vocabulary`` (``word, n``) one letter apart, once."""
    counted = vocabulary.select("word", "n", letter_counts(F.col("word")).alias("counts"))
    depth = 1
    while depth <= len(LETTER_GROUPS):
        largest = counted.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= NODE_WORDS:
            break
        depth += 1
    homes = counted.select(F.slice("counts", 1, depth).alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("counts").alias("near_counts"))
    queries = counted.withColumn("node", F.explode(reachable_nodes(F.col("counts"), depth)))

    def matrix(table: pa.Table, name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(("word", "n", "near", "near_n"), (pa.string(), pa.int64()) * 2)})
        trie = Trie(held["near"].to_pylist(), matrix(held, "near_counts"))
        found = trie.near_words(asked["word"].to_pylist(), matrix(asked, "counts"))
        mine, near = asked.select(["word", "n"]).take(pa.array(found[0])), held.select(["near", "near_n"]).take(pa.array(found[1]))
        return pa.table([*mine.columns, *near.columns], names=["word", "n", "near", "near_n"])

    return queries.groupBy("node").cogroup(homes.groupBy("node")).applyInArrow(search, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row ``word, form``: the word reached by following forms to the last.

    Each round doubles the steps taken; forms must not lead back to a word.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        reached = steps.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str, min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each word of ``min_letters`` letters that occurs ``min_count`` times.

    Two words are near if one inserted, deleted or replaced letter makes them equal. A
    word's ``form`` is its most frequent near word (ties: the first in code-point order), if
    that occurs at least ``ratio`` (over 1) times as often; ``root`` follows forms to the
    last, and is the word itself where it has no form. Null texts have no words; repeated rows
    count each time.
    """
    checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text_col).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)).checkpoint()
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("near_n") >= F.col("n") * ratio, F.struct("near", "near_n")).alias("form")).select(
        "word", "n", "n_near", F.col("form.near").alias("form"), F.col("form.near_n").alias("form_n")).checkpoint()
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
