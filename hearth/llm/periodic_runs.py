"""Periodic runs of words (maximal repetitions) by recompression.

A run is a stretch of words that repeats with some period at least twice and that no
neighbouring word extends. For each period, pairs of equal words one period apart are looked
up on a grid so narrow that every long enough run holds one of its points; over all
periods that grid has about n log n points. How far each pair goes on agreeing, forwards and
backwards, is answered exactly by a grammar that recompression builds over the words:
blocks of equal symbols, then pairs of different ones, turn into new symbols, level by level.
Equal stretches get equal symbols except near their ends, so a comparison climbs the levels
while symbols agree and descends where they stop, in about log n steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hearth.llm.texts import map_texts, mixed

#: Words whose runs are sought at once; a longer text is taken by itself.
BATCH_WORDS = 500_000
#: Grid points whose extensions are computed at once.
BATCH_POINTS = 1 << 18


class Numbers(dict):
    """Numbers words by first appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


@dataclass
class Level:
    """One level of the grammar, and how its symbols join into those of the next."""

    symbols: np.ndarray
    #: For each symbol, the position of the next level's symbol that holds it.
    parent: np.ndarray
    #: For each symbol of the next level, where it starts here; one more entry for the end.
    starts: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], self.parent[-1] - self.parent[::-1], self.starts[-1] - self.starts[::-1], self.blocks)


def join_blocks(symbols: np.ndarray) -> tuple[Level, np.ndarray]:
    """Block compression: each maximal block of one symbol becomes a symbol of the next level."""
    opens = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    starts = np.append(np.flatnonzero(opens), len(symbols))
    named = pd.factorize(symbols[starts[:-1]] * (len(symbols) + 1) + np.diff(starts))[0]
    return Level(symbols, np.cumsum(opens) - 1, starts, True), named


def join_pairs(symbols: np.ndarray, seed: int) -> tuple[Level, np.ndarray]:
    """Pair compression: symbols are dealt into left and right ones; each left-right pair becomes one symbol."""
    left = (mixed(symbols.astype(np.uint64) + np.uint64(seed << 40)) & np.uint64(1)).astype(bool)
    opens = np.concatenate([[True], ~(left[:-1] & ~left[1:])])
    starts = np.append(np.flatnonzero(opens), len(symbols))
    second = np.where(np.diff(starts) == 2, symbols[starts[1:] - 1] + 1, 0)
    named = pd.factorize(symbols[starts[:-1]] * (len(symbols) + 1) + second)[0]
    return Level(symbols, np.cumsum(opens) - 1, starts, False), named


class Grammar:
    """Recompression of a sequence of numbers, whose levels are built when a comparison reaches them.

    The sequence must begin and end with numbers that occur nowhere else in it, and its
    numbers must be smaller than its length.
    """

    def __init__(self, symbols: np.ndarray):
        self.top, self.levels, self.mirror, self.size = symbols, [], [], len(symbols)

    def level(self, height: int, backwards: bool) -> Level:
        while len(self.levels) <= height:
            level, self.top = (join_pairs(self.top, height) if height % 2 else join_blocks(self.top))
            self.levels.append(level)
            self.mirror.append(level.mirrored())
        return (self.mirror if backwards else self.levels)[height]

    def agreeing_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree right before positions ``a`` and ``b``."""
        return self.agreeing_from(self.size - a, self.size - b, backwards=True)

    def agreeing_from(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many numbers agree from positions ``a`` and ``b`` on, for arrays of different positions."""
        which, x, y, parted = np.arange(len(a)), a, b, []

        def part(differ):
            parted[-1].append((which[differ], x[differ], y[differ]))
            return which[~differ], x[~differ], y[~differ]

        while len(which):
            level = self.level(len(parted), backwards)
            parted.append([])
            which, x, y = part(level.symbols[x] != level.symbols[y])
            # inside a symbol of the next level, go past it first; equal surroundings are joined alike
            inside = (level.starts[level.parent[x]] != x) | (level.starts[level.parent[y]] != y)
            rest = np.minimum(level.starts[level.parent[x] + 1] - x, level.starts[level.parent[y] + 1] - y) if level.blocks else 1
            step = np.where(inside, rest, 0)
            x, y = x + step, y + step
            which, x, y = part(level.symbols[x] != level.symbols[y])
            x, y = level.parent[x], level.parent[y]
        for height in range(len(parted) - 1, -1, -1):
            level = self.level(height, backwards)
            if len(which):  # different symbols of the level above: at most their first part agrees
                up_x, up_y = x, y
                x, y = level.starts[up_x], level.starts[up_y]
                rest = np.minimum(level.starts[up_x + 1] - x, level.starts[up_y + 1] - y) if level.blocks else 1
                step = np.where(level.symbols[x] == level.symbols[y], rest, 0)
                x, y = x + step, y + step
            which, x, y = (np.concatenate(c) for c in zip((which, x, y), *parted[height]))
        agreeing = np.empty(len(a), np.int64)
        agreeing[which] = x - a[which]
        return agreeing


def find_runs(sequences: list[np.ndarray], min_length: int) -> list[np.ndarray]:
    """For each sequence of numbers from 0 its runs as rows ``start, length, period``, by start, then period.

    ``period`` is the smallest one; a run has at least ``min_length`` numbers and two periods.
    """
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    sizes = np.array([len(sequences[i]) for i in order], np.int64)
    most = max((int(s.max()) + 1 for s in sequences if len(s)), default=0)
    # all sequences in a row, longest first, each between marks that occur once
    parts = [np.array([most])]
    for k, i in enumerate(order):
        parts += [sequences[i], np.array([most + k + 1])]
    symbols = pd.factorize(np.concatenate(parts))[0].astype(np.int64)
    begins = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
    grammar, found, points, periods, waiting = Grammar(symbols), [np.empty((0, 3), np.int64)], [], [], 0

    def extend():
        at, period = np.concatenate(points), np.repeat([p for p, _ in periods], [n for _, n in periods])
        start = at - grammar.agreeing_before(at, at + period)
        end = at + period + grammar.agreeing_from(at, at + period)
        long = end - start >= np.maximum(min_length, 2 * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))

    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        length = max(min_length, 2 * period)
        until = begins[np.searchsorted(-sizes, -length, side="right")] - 1
        if until < length:
            break
        step = length - period
        equal = np.flatnonzero(symbols[1:until - period:step] == symbols[1 + period:until:step])
        if len(equal):
            points.append(1 + equal * step)
            periods.append((period, len(equal)))
            waiting += len(equal)
            if waiting >= BATCH_POINTS:
                extend()
                points, periods, waiting = [], [], 0
    if waiting:
        extend()
    runs = np.unique(np.concatenate(found), axis=0)
    # a multiple of the smallest period finds the same stretch again
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[:len(runs)]]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    rows = np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], owner))]
    split = np.split(rows, np.cumsum(np.bincount(owner, minlength=len(order)))[:-1]) if order else []
    result = [rows[:0]] * len(order)
    for i, own in zip(order, split):
        result[i] = own
    return result


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` less those that a run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def with_periodic_runs(docs: DataFrame, text_col: str, keep: list[str], min_words: int = 12) -> DataFrame:
    """The ``keep`` columns with ``run_starts``, ``run_lengths``, ``run_periods`` and ``collapsed_text``.

    The three arrays have one entry per run of at least ``min_words`` words, by start, then
    period; all are in words, numbered from 0. ``collapsed_text`` keeps the first period of
    each run, its words joined by one space. Null and blank texts have no runs and
    collapse to an empty text. Each row is judged by itself, repeated rows included.
    """
    def compute(texts):
        starts, lengths, periods, collapsed = [], [], [], []

        def finish(batch, numbers):
            ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in batch]
            for words, runs in zip(batch, find_runs(ids, min_words), strict=True):
                starts.append(runs[:, 0])
                lengths.append(runs[:, 1])
                periods.append(runs[:, 2])
                collapsed.append(b" ".join(without_repeats(words, runs)).decode("utf-8", "replace"))

        batch, size = [], 0
        for text in texts:
            batch.append((text or b"").split())
            size += len(batch[-1])
            if size >= BATCH_WORDS:
                finish(batch, Numbers())
                batch, size = [], 0
        finish(batch, Numbers())
        return starts, lengths, periods, collapsed

    result = {"run_starts": "array<long>", "run_lengths": "array<long>", "run_periods": "array<long>", "collapsed_text": "string"}
    return map_texts(docs, text_col, result, compute, keep)
