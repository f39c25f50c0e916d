"""Search, decontamination, quality, toxicity and licences, on rows made up for the tests."""

import math
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest

from hearth.llm import decontamination, licences, neighbours, quality, toxicity


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((600, 12)).astype(np.float32)
    points[5:12] = points[3]
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    rows += [(1000, None, "x"), (1001, [0.0] * 12, "x"), (1002, [math.nan] * 12, "x"), (1003, [None] * 12, "x"), (None, [1.0] * 12, "x"), rows[7]]
    df = spark.createDataFrame(rows, "id long, v array<float>, score string")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("id % 3 = 0"), "id", "v", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 3):
        near = sorted((i for i in range(600) if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:5]
        hits += len(set(near) & set(got[q]))
    assert set(got) == set(range(0, 600, 3)) and hits >= 0.9 * 5 * 200
    assert got[3] == [5, 6, 7, 8, 9]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0), "id", "v").count() == 0


@pytest.mark.parametrize("scan_bytes", [decontamination.SCAN_BYTES, 60])
def test_benchmark_windows_match_brute_force(spark, scan_bytes):
    pick = random.Random(4)
    words = lambda n: [pick.choice(["a", "b", "Cé", "d9"]) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate((10, 14, 25, 3))] + [(8, None), (9, " .. ")]
    texts = [None, "", *(", ".join(words(pick.randrange(40)) + items[pick.randrange(4)][1].split() + words(5)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "id long, text string, n_hit string, hit_at string")
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item long, text string"), "text", "item", "text", ["id"], n=10,
                                           scan_bytes=scan_bytes)
    plain = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() else c if ord(c) > 127 else " " for c in t or "").split()
    for r in found.collect():
        own, hit, ids = plain(texts[r["id"]]), set(), set()
        for item, text in items:
            w = plain(text)
            for s in range(len(w) - min(10, len(w)) + 1 if w else 0):
                window = w[s:s + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        ids.add(str(item))
        assert (r["n_words"], r["n_hit"], r["hit_items"]) == (len(own), len(hit), sorted(ids))


def test_benchmark_passages_are_cut(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {passage}. After!", 5), (2, passage, 6), (3, "clean", 7), (4, None, 8)], "id long, text string, n_words int")
    kept = decontamination.remove_benchmark_passages(docs, spark.createDataFrame([(1, passage)], "i long, t string"), "text", "i", "t")
    assert {r["id"]: r["text"] for r in kept.collect()} == {1: "Before, . After!", 3: "clean", 4: None}


def test_clauses_decide_what_an_insult_means():
    lexicon = toxicity.Lexicon({b"zork"})
    of = lambda text: list(toxicity.clause_patterns([lexicon[w] for w in text.encode().split()]))
    assert of("you idiot") == ["insult_aimed"] and of("zorkish thing") == ["insult_unaimed"]
    assert of("you are not an idiot") == ["insult_negated"] and of("he said idiot") == ["insult_reported"]
    assert of("a quiet day") == []
    assert of("you idiot he said") == ["insult_reported"]
    assert of("tu eres estúpido") == of("“you IMBÉCIL”".lower()) == ["insult_aimed"]
    assert of("you don’t look stupid") == ["insult_negated"] and of("ich werde dich töten") == of("te mataré") == ["threat_aimed"]


def labelled(spark, bad):
    pick = random.Random(6)
    rows = []
    for i in range(400):
        text = " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(30))
        rows.append((i, bad(text) if i % 4 == 0 else text, f"h{i % 3}", None if i % 7 == 0 else "p", int(i % 4 == 0)))
    return spark.createDataFrame([*rows, (None, None, None, None, None)], "id long, text string, host string, path string, label int")


def test_toxicity_learns_stems_and_holds_labels_out(spark):
    docs = labelled(spark, lambda t: t + " zorkab")
    got = toxicity.score_toxicity(docs, docs.select("id", "label"), "id", "text", "label").collect()
    assert len(got) == 401
    assert all(r["predicted"] == int(r["id"] % 4 == 0) for r in got if r["id"] is not None)
    assert 50 < sum(r["held_out"] for r in got) < 110


def test_quality_rejects_what_the_labels_call_bad(spark):
    docs = labelled(spark, lambda t: t.upper() + "!!!")
    good = docs.selectExpr("id", "1 - label AS quality")
    got = quality.score_quality(docs, good, "id", "text", "host", "path", "quality", ["id", "text"]).collect()
    assert len(got) == 401 and all(r["accepted"] == (r["id"] % 4 != 0) for r in got if r["id"] is not None)
    assert quality.score_quality(docs.limit(0), good, "id", "text", "host", "path", "quality", ["id"]).count() == 0
    kept = quality.drop_poor_documents(docs, good, "id", "text", "host", "path", "quality")
    assert kept.columns == docs.columns and {r["id"] for r in kept.collect()} - {None} == {i for i in range(400) if i % 4}


def plain_strength(groups):
    """Documents that a prior counts as, from lists of the documents' scores."""
    n = sum(map(len, groups))
    mean = sum(map(sum, groups)) / n
    between = sum(sum(g) ** 2 / len(g) for g in groups) / n - mean ** 2 - mean * (1 - mean) * len(groups) / n
    return min(1e6, max(1.0, mean * (1 - mean) / max(between, 1e-9) - 1))


def test_site_scores_match_plain_posteriors_of_the_other_documents(spark):
    docs = labelled(spark, lambda t: t.upper() if len(t) % 2 else t)
    rows = quality.score_quality(docs, docs.selectExpr("id", "1 - label AS quality"), "id", "text", "host", "path", "quality",
                                 ["id", "host", "path"]).collect()
    hosts, paths = {}, {}
    for r in rows:
        hosts.setdefault(r["host"], []).append(r["document_score"])
        paths.setdefault((r["host"], r["path"]), []).append(r["document_score"])
    overall = sum(r["document_score"] for r in rows) / len(rows)
    of_host, of_path = plain_strength(list(hosts.values())), plain_strength(list(paths.values()))
    odds = lambda p: math.log(p / (1 - p))
    for r in rows:
        own, host, path = r["document_score"], hosts[r["host"]], paths[r["host"], r["path"]]
        expected = (sum(host) - own + of_host * overall) / (len(host) - 1 + of_host)
        expected = (sum(path) - own + of_path * expected) / (len(path) - 1 + of_path)
        assert r["site_score"] == pytest.approx(expected, rel=1e-6)
        assert r["quality"] == pytest.approx(1 / (1 + math.exp(odds(overall) - odds(own) - odds(expected))), rel=1e-6)


def test_rare_insults_are_learned_from_unrelated_documents(spark):
    """Made-up insults, each in 15 of 1200 toxic documents; one document has many copies."""
    pick = random.Random(8)
    word = lambda first: first + "".join(pick.choices("abcdefghij", k=7))
    insults = [word("z") for _ in range(80)]
    text = lambda *more: " ".join(pick.sample(["the", "of", "and", "to", "in", *(word("w") for _ in range(5)), *more], 10 + len(more)))
    rows = [(text(insults[i % 80]), 1) for i in range(1200)] + [(text(), 0) for _ in range(8000)] + [("the xylophone of one copied text", 1)] * 500
    stems = toxicity.insult_stems(spark.createDataFrame(rows, "text string, label int"), "text", "label")
    assert all(any(w.encode().startswith(s) for s in stems) for w in insults)
    assert all(s.startswith(b"z") for s in stems)


def test_licences_match_in_canonical_form(spark):
    mit = "The MIT Licence (MIT)\n\nCopyright (c) 1999 Someone\n\n" + licences.KNOWN_LICENCES["MIT"][0].lower().replace(",", " ,")
    texts = [None, "", mit, "Prose.\nLICENSED under the Apache licence, version 2.0\nMore.", "about the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = [(r["text_licence"], r["notices"]) for r in licences.scan_licences(docs, "text", ["id"]).orderBy("id").collect()]
    assert got[2][0] == "MIT" and got[3] == (None, ["Apache-2.0"]) and [got[i] for i in (0, 1, 4)] == [(None, [])] * 3


def test_full_licence_texts_and_file_headers_are_recognised(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {f.stem: f.read_text(encoding="utf-8") for f in folder.iterdir()}
    apache = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")
    bsd = texts["BSD-3-Clause"].replace("the University", "Some Company").replace("THE REGENTS", "SOMEONE")
    header = apache[apache.index("   Copyright 2020"):]
    rows = [*((name, text) for name, text in texts.items()), ("Apache-2.0", apache), ("BSD-3-Clause", bsd),
            ("header", header), ("header", "\n".join("# " + line.strip() for line in header.splitlines()) + "\n\nimport os\n")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "id int, text string")
    got = licences.scan_licences(docs, "text", ["id"]).orderBy("id").collect()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-2-Clause", "MPL-2.0", "CC-BY-4.0"} <= set(texts)
    assert [r["text_licence"] for r in got[:-2]] == [name for name, _ in rows[:-2]]
    assert [r["notices"] for r in got[-2:]] == [["Apache-2.0"]] * 2


def test_licences_match_at_any_line_width():
    """Only copyright statements are left out of a text, wherever its lines break."""
    digest = lambda text: licences.canonical_digest(text.encode())
    for name, texts in licences.KNOWN_LICENCES.items():
        for text in (t for t in texts if len(t) > 400):
            for width in (40, 57, 72, 80, 100, 1_000_000):
                paragraphs = [textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", text)]
                assert digest("\n\n".join(paragraphs)) == digest(text), (name, width)
    isc = licences.KNOWN_LICENCES["ISC"][0].replace("the above copyright notice", "the above\ncopyright notice")
    assert digest("Copyright (c) 2020, Some\nCompany, Inc.\n\n" + isc) == digest(licences.KNOWN_LICENCES["ISC"][0])
    assert digest("Copyright (c) 2020 X. Licensed under the MIT License.") == digest("Licensed under the MIT License.")
    assert digest("Copyright 2020 X\nyou must pay") == digest("you must pay")
