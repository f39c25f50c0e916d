"""Near-duplicate documents by SimHash, linked through a generalised pigeonhole index.

The 64 bits of a fingerprint are cut into groups of correlated bits. If two
fingerprints differ in at most ``max_bits`` bits, and the groups' thresholds t
satisfy sum(t + 1) = max_bits + 1, then some group differs in at most its own t
bits. Thresholds may differ between groups (-1 leaves a group out): a dynamic
programme picks those with the fewest expected candidates. Candidates meet in an
equi-join on the group's bits, one side with up to t bits flipped, and are then
compared over all bits, so the index never loses a link.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.texts import column, map_texts, stored, unused
from hearth.session import checkpoint_dir

BITS = 64
#: Fingerprints read to estimate how often groups of bits agree; the estimate steers cost, never results.
SAMPLE = 4096
#: What a row sent to meet its candidates costs, in candidates: it is sorted and shuffled, they are only compared.
SENT_COST = 10
#: What one more probe costs beside its rows, in rows: every probe is also a part of the query plan.
PROBE_COST = 10_000
#: Shingles whose bits are summed at once.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text_col: str, keep: list[str], shingle_words: int = 3) -> DataFrame:
    """The ``keep`` columns with ``fingerprint``, the SimHash of each text as a signed long."""
    def compute(texts):
        return ([simhash(t, shingle_words) for t in texts],)

    return map_texts(docs, text_col, {"fingerprint": "long"}, compute, keep)


def correlated_groups(sample: np.ndarray, n_groups: int) -> list[int]:
    """Bit masks of ``n_groups`` groups of about equal size, correlated bits together."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(float)
    bits -= bits.mean(0)
    norm = np.sqrt((bits ** 2).sum(0)) + 1e-9
    related = np.abs(bits.T @ bits / norm[:, None] / norm[None, :])
    free, masks = list(range(BITS)), []
    for group in range(n_groups):
        size = len(free) // (n_groups - group)
        chosen = [max(free, key=lambda b: related[b, free].sum())]
        while len(chosen) < size:
            chosen.append(max((b for b in free if b not in chosen), key=lambda b: related[b, chosen].sum()))
        free = [b for b in free if b not in chosen]
        masks.append(sum(1 << b for b in chosen))
    return masks


def plan_thresholds(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each group used, with the least expected probes and candidates for ``rows``."""
    if len(sample) < 2:
        sample = np.zeros(2, np.uint64)
    pairs = sample[: len(sample) // 2], sample[len(sample) // 2: len(sample) // 2 * 2]
    best = (float("inf"), [])
    for n_groups in range(1, max_bits + 2):
        # cheapest[s]: cost and thresholds of the groups so far whose sum of (t + 1) is s
        cheapest = {0: (0.0, [])}
        for mask in correlated_groups(sample, n_groups):
            size = mask.bit_count()
            apart = np.concatenate([np.bitwise_count((pairs[0] ^ np.roll(pairs[1], k)) & np.uint64(mask))
                                    for k in range(64)]) if len(pairs[0]) else np.empty(0, np.uint8)
            step = {}
            for spent, (cost, chosen) in cheapest.items():
                for t in range(-1, max_bits - spent + 1):
                    probes = sum(comb(size, i) for i in range(t + 1))
                    agree = max((apart <= t).mean() if len(apart) else 0, probes / 2.0 ** size) if t >= 0 else 0
                    total = cost + (rows + PROBE_COST) * SENT_COST * probes + rows * rows / 2 * agree
                    if total < step.get(spent + t + 1, (float("inf"),))[0]:
                        step[spent + t + 1] = (total, [*chosen, (mask, t)])
            cheapest = step
        best = min(best, cheapest.get(max_bits + 1, best), key=lambda x: x[0])
    return [(mask, t) for mask, t in best[1] if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _key(mask: int, flips: int):
    """The bits of ``fingerprint`` under ``mask``, with those of ``flips`` inverted, beside the mask."""
    bits = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(flips)))
    return F.struct(F.lit(_signed(mask)).alias("mask"), bits.alias("bits"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    rows = fingerprints.count()
    share = min(1.0, 2 * SAMPLE / max(rows, 1))
    sample = np.array([r[0] for r in fingerprints.select("fingerprint").sample(share, seed=7).limit(SAMPLE).collect()],
                      dtype=np.int64).view(np.uint64)
    plan = plan_thresholds(sample, rows, max_bits)
    homes, probes = [_key(mask, 0) for mask, _ in plan], []
    for mask, threshold in plan:
        own = [1 << b for b in range(BITS) if mask >> b & 1]
        probes += [_key(mask, sum(flips)) for k in range(threshold + 1) for flips in combinations(own, k)]
    left = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*homes)).alias("key"))
    right = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*probes)).alias("key"))
    left, right = left.select("a", "key.*"), right.select("b", "key.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # two fingerprints meet both ways round or not at all, so one way is enough
    return left.join(right, ["mask", "bits"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_col, fingerprint, group_fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the row's own included; rows with equal fingerprints are linked,
    and so are texts without words (null or blank), whose fingerprint is 0. Null ids
    never become a component's id while another member has one.
    ``group_fingerprint`` names the component also where it has no id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, text_col, [id_col], shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(column(id_col)).alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    groups = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("group_fingerprint", F.coalesce("root", "fingerprint")))
    ids = groups.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    named = groups.select("fingerprint", "group_fingerprint").join(ids, "group_fingerprint")
    return prints.join(named, "fingerprint").select(
        column(id_col), "fingerprint", "group_fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Repeated rows of that document count as copies. Rows without an id stay, less
    exact copies of their texts.
    """
    copy_id, repeated, digest = (unused(n, docs.columns) for n in ("copy_id", "repeated", "text_digest"))
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).where(column(id_col).isNotNull())
    marked = stored(found.groupBy(column(id_col).alias(copy_id)).agg(
        (F.min("component_id") == F.col(copy_id)).alias(repeated), F.count("*").alias("n")).where(~F.col(repeated) | (F.col("n") > 1)).drop("n"), "copies")
    same_id = column(id_col) == F.col(copy_id)
    # only rows that share an id, or have none, are compared with each other as whole texts
    alone = docs.where(column(id_col).isNotNull()).join(marked, same_id, "left_anti")
    several = docs.join(marked.where(repeated), same_id, "left_semi").unionByName(docs.where(column(id_col).isNull()))
    unnamed = F.when(column(id_col).isNull(), F.xxhash64(column(text_col)))
    return alone.unionByName(several.withColumn(digest, unnamed).dropDuplicates([id_col, digest]).drop(digest))
