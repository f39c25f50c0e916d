"""Cutting repeated passages against brute force, on rows made up for the tests."""

import random

from hearth.llm import repeats
from hearth.llm.repeats import cut_repeats


def plain_cut(rows, n):
    """By row: number of words, and the words kept."""
    words = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - n + 1):
            if i is not None:
                key = tuple(w[s:s + n])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {s + k for s in range(len(w) - n + 1) if i is not None and first[tuple(w[s:s + n])] < i for k in range(n)}
        out.append((i, len(w), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_cuts_match_brute_force(spark):
    pick = random.Random(2)
    common = [f"c{i}" for i in range(6)]
    word = lambda: pick.choice(common) if pick.random() < 0.3 else f"w{pick.randrange(3000)}é"
    passages = [[word() for _ in range(pick.choice((12, 13, 14, 40)))] for _ in range(12)] + [["same"] * 30]
    rows = [(0, None), (1, ""), (2, "short text"), (None, " ".join(passages[3]))]
    for i in range(3, 90):
        text = []
        for _ in range(pick.randint(1, 5)):
            text += [word() for _ in range(pick.randrange(15))] + pick.choice(passages)[pick.randrange(3):]
        rows.append((i, pick.choice((" ", "\n", " \t ")).join(text)))
    rows += [rows[20], (20, "other text with the same id " + " ".join(passages[3]))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, starts string")
    got = cut_repeats(docs, "doc_id", "text", ["doc_id", "starts"]).collect()
    assert sorted(((r["doc_id"], r["n_words"], " ".join((r["kept_text"] or "").split())) for r in got), key=str) == plain_cut(rows, 13)
    assert all(r["n_removed"] == r["n_words"] - len((r["kept_text"] or "").split()) for r in got)
    assert cut_repeats(docs.limit(0), "doc_id", "text", ["doc_id"]).count() == 0


def test_joins_of_anchors_do_not_hash_the_texts_again(spark, monkeypatch):
    plans, store = {}, repeats.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().toString()
        return store(df, name)

    monkeypatch.setattr(repeats, "stored", noted)
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(20))) for i in range(3)], "doc_id long, text string")
    assert sum(r["n_removed"] for r in cut_repeats(docs, "doc_id", "text", ["doc_id"]).collect()) == 40
    assert not [name for name in ("shared-anchors", "anchors") if "MapInArrow" in plans[name]]
