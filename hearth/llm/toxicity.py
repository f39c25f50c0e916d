"""Toxicity scores from a weighted grammar of clauses.

Small finite-state machines are composed into one, which runs over the words of a clause: one
notes a target (a person spoken to or about), one a negation nearby, one reported speech. A
negation counts where an insult or a threat is read, the others anywhere in the clause. Their states
decide which pattern the clause matches, so "you are no idiot" and "'idiot', he said" differ
from "you idiot". Beside the listed insults, stems
of insults are learned from labelled documents, which covers inflected words of any
language. A pattern's weight is learned too; a document's score adds up the patterns
found in it and missing.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import WordHashes, column, map_texts, mixed
from hearth.session import checkpoint_dir

#: What the machines read, as words without accents or capitals.
LEXICON = {
    "insult": """idiot idiots moron morons imbecile stupid clown clowns loser losers scum trash vermin worthless pathetic
        disgusting degenerate idiota imbecil estupido idiote stupide trottel dummkopf abschaum""",
    "threat": """kill murder hurt destroy strangle stab shoot burn beat crush matar matare tuer tuerai toten umbringen""",
    "target": """you your youre yourself u they them he him she her these those people tu te vous usted ustedes ti du dich
        ihr sie""",
    "negation": "not no never isnt arent dont wont cannot cant without nicht kein keine nie ne pas jamais nunca",
    "report": "said says wrote writes claimed called quoted reported according dijo dit sagte schrieb",
}
#: Patterns a clause can match: what is said, and how.
PATTERNS = [f"{what}_{how}" for what in ("insult", "threat") for how in ("aimed", "unaimed", "negated", "reported")]
#: Words after which a negation no longer applies.
NEGATION_REACH = 4
#: Labelled documents that insult stems are learned from, at most.
LABELLED = 20_000
#: Bytes of a word, with the space after it, that may be a stem.
STEM_BYTES = (4, 5, 6, 7)
#: A stem occurs in so many toxic documents at least, and so many times as often in them as in others.
STEM_COUNT, STEM_RATIO = 5, 50
#: Chance, at most, that a stem with no relation to the labels is taken for one that has; a corpus has millions of them.
STEM_CHANCE = 1e-8
#: Bytes to words: A-Z lower-cased, apostrophes dropped below, ends of clauses to full stops, other marks to spaces.
CLAUSES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57
                else 46 if b in b".!?;:\n" else 32 for b in range(256))


def plain_letters(word: bytes) -> str:
    """``word`` in lower case, without accents, typographic apostrophes and quotes."""
    return "".join(c for c in unicodedata.normalize("NFKD", word.decode("utf-8", "replace").lower()) if c.isalnum())


class Lexicon(dict):
    """What the machines read for a word (bytes), or None; remembers up to ``limit`` words."""

    def __init__(self, stems: set[bytes], limit: int = 500_000):
        super().__init__()
        self.stems, self.limit = stems, limit
        self.listed = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}

    def __missing__(self, word: bytes) -> str | None:
        if len(self) >= self.limit:
            self.clear()
        insult = any((word + b" ")[:n] in self.stems for n in STEM_BYTES)
        value = self[word] = self.listed.get(word.decode() if word.isascii() else plain_letters(word), "insult" if insult else None)
        return value


def noting(symbol: str) -> Callable[[int, str | None], int]:
    """A machine in state 1 from the first ``symbol`` on."""
    return lambda state, read: int(state or read == symbol)


def counting_down(symbol: str, reach: int) -> Callable[[int, str | None], int]:
    """A machine in state ``reach`` at ``symbol``, and one lower with each word after it."""
    return lambda state, read: reach if read == symbol else max(0, state - 1)


def composed(*machines: Callable[[int, str | None], int]) -> dict[tuple, dict[str | None, tuple]]:
    """All ``machines`` as one: for each joint state that they can reach, the next one by what is read."""
    start = (0,) * len(machines)
    steps, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        if state not in steps:
            steps[state] = {read: tuple(m(s, read) for m, s in zip(machines, state)) for read in (None, *LEXICON)}
            open_states += steps[state].values()
    return steps


GRAMMAR = composed(noting("target"), noting("report"), counting_down("negation", NEGATION_REACH))


def clause_patterns(symbols: list):
    """The patterns that a clause matches, given what its words are."""
    state, hits = (0, 0, 0), []
    for symbol in symbols:
        state = GRAMMAR[state][symbol]
        if symbol in ("insult", "threat"):
            hits.append((symbol, state[2]))
    for symbol, negated in hits:
        yield f"{symbol}_{'reported' if state[1] else 'negated' if negated else 'aimed' if state[0] else 'unaimed'}"


def with_patterns(docs: DataFrame, text_col: str, keep: list[str], stems: set[bytes] = frozenset()) -> DataFrame:
    """The ``keep`` columns with ``patterns``, one bit for each of ``PATTERNS`` that some clause matches."""
    lexicon = Lexicon(set(stems))

    def compute(texts):
        found = []
        for text in texts:
            plain, bits = (text or b"").translate(CLAUSES, b"'"), 0
            symbols = set(map(lexicon.__getitem__, plain.replace(b".", b" ").split()))
            if "insult" in symbols or "threat" in symbols:
                for clause in plain.split(b"."):
                    for pattern in clause_patterns([lexicon[w] for w in clause.split()]):
                        bits |= 1 << PATTERNS.index(pattern)
            found.append(bits)
        return (found,)

    return map_texts(docs, text_col, {"patterns": "int"}, compute, keep)


def copy_sign(hashes: np.ndarray) -> list[int]:
    """What copies of a text have in common, given its words' hashes: two minimum hashes of its runs of three words."""
    if not len(hashes):
        return [0, 0]
    padded = np.concatenate([hashes, np.zeros(2, np.uint64)])
    runs = mixed(mixed(mixed(padded[:-2]) + padded[1:-1]) + padded[2:])
    return np.array([runs.min(), mixed(runs).min()]).view(np.int64).tolist()


def insult_stems(labelled: DataFrame, text_col: str, label_col: str) -> set[bytes]:
    """Beginnings of words that mark toxic documents (label 1) among ``labelled`` ones.

    Copies with the same label count once, so that they don't make the rare words of one
    document look telling. A stem may be rare: what counts is that chance hardly explains
    how its documents are labelled (Chernoff's bound on the binomial tail).
    """
    hashes = WordHashes()

    def compute(texts):
        signs, stems = [], []
        for text in texts:
            words = (text or b"").translate(CLAUSES, b"'").replace(b".", b" ").split()
            signs.append(copy_sign(hashes.of(words)))
            stems.append(list({(w + b" ")[:n].hex() for w in set(words) for n in STEM_BYTES}))
        return signs, stems

    once = (map_texts(labelled, text_col, {"sign": "array<long>", "stems": "array<string>"}, compute, [label_col])
            .groupBy(column(label_col).alias("label"), "sign").agg(F.max_by("stems", F.size("stems")).alias("stems")).checkpoint())
    sizes = {r["label"]: r["count"] for r in once.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return set()
    counts = once.select("label", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("o"))
    t, o, share = F.col("t"), F.col("o"), toxic / (toxic + other)
    surprise = t * F.log(t / (t + o) / share) + F.when(o > 0, o * F.log(o / (t + o) / (1 - share))).otherwise(0)
    telling = counts.where((t >= STEM_COUNT) & (t / toxic >= STEM_RATIO * o / other) & (surprise >= -math.log(STEM_CHANCE)))
    found = {bytes.fromhex(r["stem"]): r["t"] for r in telling.collect()}
    longer = {s[:n] for s, count in found.items() for n in range(1, len(s)) if count >= 0.9 * found.get(s[:n], math.inf)}
    return found.keys() - longer


def pattern_weights(labelled: DataFrame, label_col: str) -> tuple[float, list[tuple[float, float]]]:
    """Prior log odds and, by pattern, the log likelihood ratios of finding and of missing it."""
    toxic, total = F.col(label_col) == 1, F.count("*").alias("n")
    has = [F.count_if((F.col("patterns").bitwiseAND(1 << i)) > 0).alias(p) for i, p in enumerate(PATTERNS)]
    rows = {r["toxic"]: r for r in labelled.groupBy(toxic.alias("toxic")).agg(total, *has).collect()}
    count = lambda label, name: rows[label][name] if label in rows else 0
    share = lambda label, name: (count(label, name) + 0.5) / (count(label, "n") + 1)
    ratios = [(math.log(share(True, p) / share(False, p)), math.log((1 - share(True, p)) / (1 - share(False, p)))) for p in PATTERNS]
    return math.log((count(True, "n") + 1) / (count(False, "n") + 1)), ratios


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``id_col, held_out, score, predicted`` of every document.

    ``held_out`` marks the fifth of the documents (by a checksum of the id) whose labels
    are not used. Stems are learned from at most ``LABELLED`` of the others, weights from
    all. Labels other than 0 and 1 are ignored. Null and empty
    texts match no pattern and get the score of such a text.
    """
    checkpoint_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(column(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = (labels.select(column(id_col).alias("labelled_id"), column(label_col).cast("int").alias("label"), held_out.alias("held_out"))
             .where("label in (0, 1) and not held_out").drop("held_out"))
    some = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(LABELLED)
    texts = docs.select(column(id_col).alias("doc"), column(text_col).alias("text")).join(F.broadcast(some), F.col("doc") == F.col("labelled_id"))
    stems = insult_stems(texts, "text", "label")
    found = with_patterns(docs, text_col, [id_col], stems).withColumn("held_out", held_out).checkpoint()
    learned = found.join(known, column(id_col) == F.col("labelled_id"))
    prior, ratios = pattern_weights(learned, "label")
    odds = F.lit(prior)
    for i, (present, missing) in enumerate(ratios):
        odds = odds + F.when(F.col("patterns").bitwiseAND(1 << i) > 0, present).otherwise(missing)
    scored = found.withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select(column(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
