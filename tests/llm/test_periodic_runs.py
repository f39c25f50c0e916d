"""Periodic runs against brute force, on rows made up for the tests."""

import random

import numpy as np

from hearth.llm.periodic_runs import Grammar, find_runs, with_periodic_runs


def plain_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(min_length, 2 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_words(pick, letters):
    words = []
    while len(words) < pick.randrange(100):
        words += [letters[pick.randrange(len(letters))] for _ in range(pick.randint(1, 8))] * pick.choice((1, 1, 2, 3, 7))
    return words


def test_runs_match_brute_force():
    pick = random.Random(3)
    for _ in range(150):
        texts = [made_words(pick, range(pick.choice((1, 2, 3, 6)))) for _ in range(pick.randrange(6))]
        least = pick.choice((2, 5, 12))
        got = find_runs([np.array(t, np.int64) for t in texts], least)
        assert [[tuple(r) for r in runs.tolist()] for runs in got] == [plain_runs(t, least) for t in texts]


def test_comparisons_are_exact():
    pick = random.Random(6)
    words = made_words(pick, range(2)) * 5
    sequence = np.array([2, *words, 3], np.int64)
    a, b = np.array([(i, j) for i in range(1, len(words)) for j in range(i + 1, len(words), 7)]).T
    grammar = Grammar(sequence)
    for i, j, after, before in zip(a, b, grammar.agreeing_from(a, b), grammar.agreeing_before(a, b), strict=True):
        assert (sequence[i:i + after] == sequence[j:j + after]).all() and sequence[i + after] != sequence[j + after]
        assert (sequence[i - before:i] == sequence[j - before:j]).all() and sequence[i - before - 1] != sequence[j - before - 1]


def test_rows_of_all_kinds(spark):
    pick = random.Random(9)
    rows = [(1, None), (1, ""), (2, " \n "), (3, "no " * 50), (3, "no " * 50), (None, "é ß " * 9)]
    rows += [(i, pick.choice((" ", "\n", " \t")).join(made_words(pick, ["a", "b", "ç", "d."]))) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, text_bytes string")
    got = with_periodic_runs(docs, "text", ["doc_id", "text_bytes"]).collect()
    expected = []
    for i, text in rows:
        words = (text or "").split()
        runs = plain_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(((r["doc_id"], list(zip(r["run_starts"], r["run_lengths"], r["run_periods"])), r["collapsed_text"]) for r in got),
                  key=str) == sorted(expected, key=str)
    assert with_periodic_runs(docs.limit(0), "text", ["doc_id"]).count() == 0
