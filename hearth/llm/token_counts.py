"""Token counts of whole texts: batches go through a tokenizer library and only lengths come back."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import map_texts, split_at_spaces

#: Bytes of text handed to the tokenizer at once.
BATCH_BYTES = 1 << 20
#: Parts of texts whose counts a worker remembers.
CACHE = 1_000_000


def balanced(texts: list[str], limit: int = BATCH_BYTES):
    """Consecutive runs of ``texts`` of about ``limit`` characters each, one text at least."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


class LibraryCounter:
    """Counts tokens with the library that reads the file: tokenizers for .json, sentencepiece for .model."""

    def __init__(self, content: bytes, kind: str):
        self.splits = False
        if kind == ".json":
            import tokenizers

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are what runs in parallel
            spec = json.loads(content)
            before = spec["pre_tokenizer"] or {}
            self.splits = (not spec["normalizer"] and before.get("type") == "ByteLevel"
                           and before.get("use_regex", True) and not before.get("add_prefix_space")
                           and not any(" " in a["content"] or a["lstrip"] or a["rstrip"] for a in spec["added_tokens"]))
            tokenizer = tokenizers.Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        elif kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: [len(e) for e in model.encode(texts, num_threads=1)]
        else:
            raise ValueError(f"no tokenizer library for {kind} files")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Where the tokenizer splits at spaces anyway, each different part is encoded once."""
        if not self.splits:
            return [n for run in balanced(texts) for n in self.encode(run)]
        if len(self.known) > CACHE:
            self.known.clear()
        split, known = [split_at_spaces(t) for t in texts], self.known
        new = list({p for parts in split for p in parts[1:] if p not in known})
        for run in balanced(new):
            known.update(zip(run, self.encode([" " + p for p in run]), strict=True))
        first = [n for run in balanced([parts[0] for parts in split]) for n in self.encode(run)]
        return [n + sum(map(known.__getitem__, parts[1:])) for n, parts in zip(first, split, strict=True)]


def with_token_counts(df: DataFrame, text_col: str, tokenizer_path: str, keep: list[str],
                      limit: int = 512) -> DataFrame:
    """The ``keep`` columns with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts cover whole texts, without begin, end or added special tokens. A null text
    counts as an empty one. The tokenizer file is read where the job starts.
    """
    with open(tokenizer_path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    kind, workers = os.path.splitext(tokenizer_path)[1], {}

    def compute(texts):
        counter = workers.get("counter") or workers.setdefault("counter", LibraryCounter(shared.value, kind))
        sizes, counts, run, size = [len(t or b"") for t in texts], [], [], 0
        for text in texts:
            run.append((text or b"").decode("utf-8", "replace"))
            size += len(run[-1])
            if size >= 8 * BATCH_BYTES:
                counts += counter.count(run)
                run, size = [], 0
        return sizes, counts + counter.count(run)

    counted = map_texts(df, text_col, {"n_bytes": "long", "n_tokens": "long"}, compute,
                        [c for c in keep if c.lower() != "over_limit"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
