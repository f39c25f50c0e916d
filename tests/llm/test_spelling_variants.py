"""Spelling variants against brute force, on words made up for the tests."""

import random
import re
from collections import Counter

from hearth.llm import spelling_variants as variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts, min_letters, min_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", t or ""))
    lowered = Counter()
    for word, n in counts.items():
        lowered["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)] += n
    words = {w: n for w, n in lowered.items() if len(w) >= min_letters and n >= min_count}
    forms, rows = {}, []
    for word, n in words.items():
        close = [w for w in words if near(word, w)]
        best = min(close, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= ratio * n else None
        rows.append((word, n, len(close), forms[word], words.get(forms[word])))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return sorted((*r, root(r[0])) for r in rows)


def texts(pick):
    stems = ["".join(pick.choice("aeinrstégjß") for _ in range(pick.randint(3, 7))) for _ in range(25)]
    for _ in range(120):
        out = []
        for _ in range(60):
            word = pick.choice(stems[:pick.randint(1, 25)])
            for _ in range(pick.choice((0, 0, 1, 1, 2))):
                k = pick.randrange(len(word) + 1)
                word = word[:k] + pick.choice(("", "a", "é", "Ø", "j", "g", "×")) + word[k + pick.randrange(2):] or "a"
            out.append(pick.choice((word, word.title(), word.upper())))
        yield pick.choice((" ", "1", "\n", "ł", "-")).join(out)


def compared(spark, rows, **limits):
    docs = spark.createDataFrame([(t, 1) for t in rows], "text string, word int")
    got = variants.spelling_variants(docs, "text", **limits).collect()
    assert sorted(((r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got), key=str) == sorted(
        plain_variants(rows, **limits), key=str)
    return got


def test_variants_match_brute_force(spark):
    rows = [None, "", "a" * 3000 + " " + "a" * 2999, *texts(random.Random(4))]
    got = compared(spark, [*rows, rows[5]], min_letters=4, min_count=2, ratio=2)
    assert any(r["root"] not in (r["word"], r["form"]) for r in got)
    compared(spark, rows[:3], min_letters=1, min_count=1, ratio=2)
    assert variants.spelling_variants(spark.createDataFrame([], "text string"), "text").count() == 0


def test_split_nodes_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(variants, "NODE_WORDS", 60)
    compared(spark, list(texts(random.Random(8)))[:30], min_letters=3, min_count=1, ratio=1.5)


def test_words_are_counted_without_python_workers(spark):
    counts = variants.count_words(spark.createDataFrame([("Été ÉTÉ été tea Tea",)], "text string"), "text")
    assert {r["word"]: r["n"] for r in counts.collect()} == {"Été": 1, "ÉtÉ": 1, "été": 1, "tea": 2}
    assert "Python" not in counts._jdf.queryExecution().toString() and "InArrow" not in counts._jdf.queryExecution().toString()
