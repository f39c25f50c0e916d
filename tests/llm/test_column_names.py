"""Operators leave extra columns alone, even if these are called like columns of their own; texts are made up for the tests."""

import random

import pytest

from hearth.llm import decontamination, quality, repeats, simhash, texts

NAMES = ("own", "h", "p", "vector", "features", "row", "host", "path", "doc", "label", "good", "n", "text_digest", "poor_id", "copy_id", "component_id",
         "fingerprint", "unnamed_text", "repeat_id", "repeat_text", "starts", "kept_text", "n_words", "n_removed", "n_hit", "clean_text",
         "text_bytes", "kept_0", "beside_0", "id", "dotted.name", "turns")


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(["river", "mill", "tower", "bridge", "stone", "corn"], k=40)), "s", "en", *(f"{n}{i}" for n in NAMES)) for i in range(30)]
    fields = ["doc_id long", "body string", "source string", "lang string", *(f"`{n}` string" for n in NAMES)]
    return spark.createDataFrame([*rows, (None,) * len(fields)], ", ".join(fields))


def test_extra_columns_stay(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "no such words")], "item_id long, text string")
    for left in (quality.drop_poor_documents(docs, labels, "doc_id", "body", "source", "lang", "quality"),
                 simhash.drop_near_duplicates(docs, "doc_id", "body"), repeats.drop_repeated_passages(docs, "doc_id", "body"),
                 decontamination.remove_benchmark_passages(docs, benchmark, "body", "item_id", "text")):
        assert left.columns == docs.columns
        rows = left.collect()
        assert rows and all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in NAMES)


def test_unused_names():
    assert texts.unused("a", ["b"]) == "a" and texts.unused("a", ["A", "a_"]) == "a__"
