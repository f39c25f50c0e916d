"""Encoding, decoding and counting against the tokenizer library, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(texts):
    library = tokenizers.Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def made_up_texts():
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "Bat", "é", "²", "一", "<|endoftext|>", "'s", "12", "!?", " the", "ation"]
    return [None, "", " ", "  two  spaces ", "x" * 5000, *("".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(200))]


def test_ids_texts_and_counts_match_the_library(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, n_tokens string")
    ids = bpe.encode_texts(docs, "text", PATH, ["id", "n_tokens"])
    back = bpe.decode_texts(ids, "token_ids", PATH, ["id", "token_ids", "n_tokens"]).orderBy("id").collect()
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in back] == library_ids(texts)
    assert [r["decoded_text"] for r in back] == [t or "" for t in texts]
    at_once = bpe.encode_texts(docs.withColumn("decoded_text", F.lit("x")), "text", PATH, ["id", "decoded_text"], decoded=True)
    assert at_once.orderBy("id").collect() == [(r["id"], r["token_ids"], len(r["token_ids"]) // 4, r["decoded_text"]) for r in back]
    counts = token_counts.with_token_counts(docs, "text", PATH, ["id"], limit=20).orderBy("id").collect()
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts] == [
        (len((t or "").encode()), len(i), len(i) > 20) for t, i in zip(texts, library_ids(texts))]


def test_long_words_stream_to_the_same_ids():
    tokenizer = bpe.read_tokenizer(PATH)
    encoder, pick = bpe.Encoder(tokenizer, chunk=1), random.Random(4)
    letters = sorted(t.decode() for t in tokenizer["vocab"] if t.isalpha())
    for word in ("".join(pick.choices(letters, k=500)), "".join(pick.choices("ab", k=1500)), "a" * 2000):
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == library_ids([word])[0]


def test_broken_bytes_decode_to_replacement_characters():
    tokenizer = bpe.read_tokenizer(PATH)
    library, pick = tokenizers.Tokenizer.from_file(PATH), random.Random(5)
    for _ in range(50):
        ids = [pick.randrange(50257) for _ in range(40)]
        assert bpe.decoder(tokenizer)(bpe.packed(ids)) == library.decode(ids, skip_special_tokens=False)


def test_corpus_documents_are_decoded_and_compared(spark):
    """The last text is deliberately broken UTF-8, made up for the test."""
    docs = spark.createDataFrame([(0, "Plain text, é\n"), (1, ""), (2, None)], "doc_id int, text string").union(
        spark.sql("SELECT 3, CAST(X'61FF62' AS STRING)"))
    got = corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()
    assert [r["restored"] for r in got] == [True, True, True, False]
    assert got[0]["decoded_sha256"] == hashlib.sha256("Plain text, é\n".encode()).hexdigest() and len(got[0]["token_ids"]) == 4 * got[0]["n_tokens"]
