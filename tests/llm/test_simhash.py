"""Near-duplicate components against brute force, on rows made up for the tests."""

import random

import numpy as np
import xxhash

from hearth.llm import simhash
from hearth.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(values):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_components_match_brute_force(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Édith", "A", "ZED"]
    texts = [None, "", "  ", "one", "ONE", "one two"]
    for _ in range(40):
        base = [pick.choice(words) for _ in range(pick.choice((5, 60, 400)))]
        for _ in range(pick.choice((1, 3))):
            texts.append(" ".join(base))
            base[pick.randrange(len(base))] = "changed"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, fingerprint string")
    got = {r["id"]: r for r in simhash.near_duplicates(docs, "id", "text").collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == values
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(values)


def test_every_close_pair_is_linked(spark):
    pick = random.Random(1)
    base = [pick.getrandbits(64) for _ in range(60)]
    near = [v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for v in base for _ in range(5)]
    values = sorted({*base, *near})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r["a"], r["b"]) for r in simhash.fingerprint_links(frame, 3).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert got == want


def test_thresholds_cover_the_distance():
    sample = np.random.default_rng(3).integers(0, 1 << 63, 500, dtype=np.uint64)
    for rows in (10, 10**6, 10**10):
        plan = simhash.plan_thresholds(sample, rows, 3)
        assert sum(t + 1 for _, t in plan) == 4
        assert all(a & b == 0 for i, (a, _) in enumerate(plan) for b, _ in plan[:i])


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", 1), (1, "a b c d e", 2), (1, "a b c d e", 2), (2, "quite another text", 3),
            (None, "no id here at all", 4), (None, "no id here at all", 5)]
    docs = spark.createDataFrame(rows, "id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs, "id", "text")
    assert kept.columns == docs.columns
    assert sorted((r["id"] or 0) for r in kept.collect()) == [0, 1, 2]
    assert simhash.drop_near_duplicates(docs.limit(0), "id", "text").count() == 0


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0), "a", "b").count() == 0
