"""The jobs' digests and columns against plain Python, over small tables made up for the tests."""

import hashlib
import os
import random

import pytest
import tokenizers

from hearth.llm import jobs

TEXTS = [None, "", " \n ", "Été à Paris – it's 5 o'clock!", "no " * 40, "\\### Assistant: </turn> ok"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, pick = str(tmp_path_factory.mktemp("tables")), random.Random(3)
    words = ["river", "Mill", "tower,", "é", "stone.", "the", "of"]
    passage = " ".join(pick.choices(words, k=16))
    texts = [*TEXTS, *(" ".join([*pick.choices(words, k=pick.randrange(30)), passage, *pick.choices(words, k=5)]) for _ in range(8))]
    documents = [(i, t, "en", "s") for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", "Paris it")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: t or "" for i, t, *_ in documents}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_cut_texts(spark, tables):
    folder, texts = tables
    first = {}
    for i, text in texts.items():
        w = text.split()
        for s in range(len(w) - 12):
            first.setdefault(tuple(w[s:s + 13]), i)
    got = by_id(jobs.repeated_passages(spark, folder))
    for i, text in texts.items():
        w = text.split()
        gone = {s + k for s in range(len(w) - 12) if first[tuple(w[s:s + 13])] < i for k in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(w), len(gone), sha(kept))


def test_benchmark_items(spark, tables):
    folder, texts = tables
    got = by_id(jobs.documents_without_benchmarks(spark, folder))
    assert [got[i]["items_sha256"] for i in (0, 3, 8)] == [sha(""), sha(""), sha("q1")]
    assert got[8]["n_items"] == 1 and got[8]["contaminated"] and got[8]["n_hit"] >= 16 and not got[3]["contaminated"]
    assert set(got) == set(texts)


def test_tokens(spark, tables):
    folder, texts = tables
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    got, counts = by_id(jobs.encoded_documents(spark, folder)), by_id(jobs.document_token_counts(spark, folder))
    for i, text in texts.items():
        digest = sha(b"".join(n.to_bytes(4, "little") for n in ids[i]))
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == (len(ids[i]), digest, sha(library.decode(ids[i], skip_special_tokens=False)))
        assert (counts[i]["n_bytes"], counts[i]["n_tokens"], counts[i]["over_limit"]) == (len(text.encode()), len(ids[i]), len(ids[i]) > 512)


def test_near_duplicates(spark, tables):
    folder, texts = tables
    got = by_id(jobs.near_duplicate_documents(spark, folder))
    assert {got[i]["fingerprint"] for i in (0, 1, 2)} == {"0" * 16} and {got[i]["component_id"] for i in (0, 1, 2)} == {0}
    reached = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (int(got[a]["fingerprint"], 16) ^ int(got[b]["fingerprint"], 16)).bit_count() <= 3:
                    reached[a] = min(reached[a], reached[b])
    assert {i: r["component_id"] for i, r in got.items()} == reached


def test_chats(spark):
    turns = {1: [("user", "a<b\\"), ("assistant", "</turn>"), ("human", "é"), ("assistant", TEXTS[-1])], 2: [("gpt", "")]}
    rows = [(c, i, role, text or None) for c, own in turns.items() for i, (role, text) in enumerate(own)]
    got = {r["conv_id"]: r for r in jobs.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c, own in turns.items():
        loss = "".join(t for r, t in own if r == "assistant")
        assert (got[c]["n_turns"], got[c]["turns_sha256"]) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), sha(loss))


def test_runs(spark):
    text = "a b c " + "x y " * 10 + "end"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = by_id(jobs.documents_runs(docs))
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 3, 20, 2, 10000]
    assert (got[1]["runs_sha256"], got[1]["collapsed_sha256"]) == (sha("3,20,2\n"), sha("a b c x y end"))
    assert [got[2][c] for c in ("n_runs", "start", "runs_sha256", "collapsed_sha256")] == [0, None, sha(""), sha("")]
