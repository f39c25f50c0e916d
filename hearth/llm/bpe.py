"""Byte-level BPE encoding and decoding as streaming transducers.

The encoder reads a text from left to right. Merges never cross the pre-tokeniser's
word boundaries, so an ordinary word is encoded whole. A word longer than the buffer
goes through it piece by piece: a token is emitted once no text that may still follow
can change it, which ``sufficient_lookahead`` bounds from the merge list alone. The
decoder turns token bytes into text with an incremental UTF-8 state machine.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import codecs
import json
import struct
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame

from hearth.llm.texts import map_texts, split_at_spaces

#: How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and parts of texts whose ids a worker remembers.
CACHE = 500_000
#: Ids decoded at once.
BLOCK = 1 << 16


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files: visible Latin-1 for itself, then 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


def read_tokenizer(path: str) -> dict:
    """Vocabulary, merges and added tokens of a byte-level BPE ``.json`` file, with tokens as bytes.

    Rejects files whose normaliser, pre-tokeniser or model options this encoder does not follow.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or model["type"] != "BPE" or model.get("ignore_merges")):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    chars = printable_bytes()
    raw = {token: bytes(chars[c] for c in token) for token in model["vocab"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"vocab": {raw[t]: i for t, i in model["vocab"].items()}, "merges": [(raw[a], raw[b]) for a, b in merges],
            "added": {a["content"]: a["id"] for a in spec["added_tokens"]}}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which following text can no longer change a token, for any text.

    Merges apply in list order. Text added at the end changes a token on its left only
    by merging with it, and that change reaches the next token to the left only through
    a later merge whose right part begins with the token just changed. The longest such
    chain, in bytes of the tokens it runs over, is the bound.
    """
    first_part: dict[bytes, bytes] = {}
    reach: dict[bytes, int] = {}
    for left, right in merges:
        token, further = right, 0
        while token is not None:
            further = max(further, reach.get(token, 0))
            token = first_part.get(token)
        reach[left] = max(reach.get(left, 0), len(left) + further)
        first_part.setdefault(left + right, left)
    return max(reach.values(), default=0)


def packed(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts with a tokenizer from ``read_tokenizer``; ids come packed, four bytes each."""

    def __init__(self, tokenizer: dict, chunk: int = 512):
        vocab, self.added = tokenizer["vocab"], tokenizer["added"]
        self.sizes = {i: len(token) for token, i in vocab.items()}
        self.bytes = [vocab[bytes([b])] for b in range(256)]
        self.span = max(vocab.values()) + 1
        #: By pair of ids (left * span + right): the merge's rank and the merged id (rank * span + id).
        self.merges = {vocab[a] * self.span + vocab[b]: rank * self.span + vocab[a + b]
                       for rank, (a, b) in enumerate(tokenizer["merges"])}
        self.lookahead = sufficient_lookahead(tokenizer["merges"])
        self.chunk = max(chunk, *self.sizes.values())
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data`` taken as one whole word: the first merge of the list that fits applies, leftmost first."""
        span, find, none = self.span, self.merges.get, self.span * (len(self.merges) + 1)
        ids = [self.bytes[b] for b in data]
        costs = [find(a * span + b, none) for a, b in zip(ids, ids[1:])]
        while costs and (best := min(costs)) < none:
            i = costs.index(best)
            ids[i] = merged = best % span
            del ids[i + 1], costs[i]
            if i:
                costs[i - 1] = find(ids[i - 1] * span + merged, none)
            if i < len(costs):
                costs[i] = find(merged * span + ids[i + 1], none)
        return ids

    def stream(self, data: bytes) -> bytes:
        """Ids of a long word, holding no more than the buffer's tokens at a time."""
        out, start = array("I"), 0
        while len(data) - start > self.chunk + self.lookahead:
            stable = start + self.chunk
            for i in self.merge(data[start:stable + self.lookahead]):
                if start + self.sizes[i] > stable:
                    break
                out.append(i)
                start += self.sizes[i]
        out.extend(self.merge(data[start:]))
        return packed(out)

    def word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= CACHE:
                self.known.clear()
            data = word.encode()
            if len(data) > 64:
                return self.stream(data)
            ids = self.known[word] = packed(self.merge(data))
        return ids

    def part(self, part: str) -> bytes:
        """Ids of a space and the ``part`` that follows it."""
        ids = b"".join(map(self.word, self.words.findall(" " + part)))
        if len(part) <= 64:
            if len(self.parts) >= CACHE:
                self.parts.clear()
            self.parts[part] = ids
        return ids

    def plain(self, text: str) -> bytes:
        """Ids of text without added tokens."""
        first, *rest = split_at_spaces(text)
        found = self.parts.get
        return b"".join([*map(self.word, self.words.findall(first)),
                         *[found(p) or self.part(p) for p in rest]])

    def encode(self, text: str) -> bytes:
        if self.specials is None or not (hits := list(self.specials.finditer(text))):
            return self.plain(text)
        out, at = [], 0
        for hit in hits:
            out += [self.plain(text[at:hit.start()]), self.added[hit.group()].to_bytes(4, "little")]
            at = hit.end()
        return b"".join([*out, self.plain(text[at:])])


def decoder(tokenizer: dict):
    """A function from packed ids to their text; bytes that are not UTF-8 become U+FFFD."""
    pieces = {i: token for token, i in tokenizer["vocab"].items()}
    pieces |= {i: text.encode() for text, i in tokenizer["added"].items()}

    def decode(data: bytes) -> str:
        ids, state, out = np.frombuffer(data, "<u4"), codecs.getincrementaldecoder("utf-8")("replace"), []
        for i in range(0, len(ids), BLOCK):
            out.append(state.decode(b"".join(map(pieces.__getitem__, ids[i:i + BLOCK].tolist()))))
        return "".join([*out, state.decode(b"", True)])

    return decode


def encode_texts(df: DataFrame, text_col: str, tokenizer_path: str, keep: list[str], decoded: bool = False) -> DataFrame:
    """The ``keep`` columns with ``token_ids`` (packed) and ``n_tokens`` of each whole text.

    Added tokens found in a text get their ids; none are put around it. A null text
    counts as an empty one: no ids. The tokenizer file is read where the job starts.
    With ``decoded`` there is also ``decoded_text``, decoded from the ids in the same
    pass: a task with ``decode_texts`` after this function holds two Python workers.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    workers: dict = {}

    def compute(texts):
        if not workers:
            workers.update(encoder=Encoder(shared.value), decode=decoder(shared.value) if decoded else None)
        ids = [workers["encoder"].encode((t or b"").decode("utf-8", "replace")) for t in texts]
        found = ids, [len(x) // 4 for x in ids]
        return (*found, [workers["decode"](x) for x in ids]) if decoded else found

    result = {"token_ids": "binary", "n_tokens": "long"} | ({"decoded_text": "string"} if decoded else {})
    return map_texts(df, text_col, result, compute, keep)


def decode_texts(df: DataFrame, ids_col: str, tokenizer_path: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``decoded_text``, the text of the packed ids in ``ids_col`` (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    workers: dict = {}

    def compute(column):
        decode = workers.get("decode") or workers.setdefault("decode", decoder(shared.value))
        return ([decode(ids or b"") for ids in column],)

    return map_texts(df, ids_col, {"decoded_text": "string"}, compute, keep)
