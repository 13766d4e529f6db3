"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set if most of a text's word runs have it set in their hash. Documents whose
fingerprints differ in at most two bits are linked, and chains of links make a component.

1. **Partitions.** The 64 bits are grouped so that bits that tend to agree share a partition. That
   leaves the others as even as they can be.
2. **Thresholds.** If the thresholds of ``m`` partitions add up to ``2 - m + 1``, two linked fingerprints
   differ in no more bits of some partition than its threshold. A threshold of -1 means a partition
   is never looked at. Dynamic programming picks the thresholds, and the number of partitions, with
   the least expected work, so more fingerprints get longer keys.
3. **Probes.** A fingerprint looks up, for each partition, the keys within its threshold, and those
   that it meets there are verified on all bits.
4. **Crowds.** Texts from one template can share a key by the thousand. Their fingerprints aren't compared
   in pairs: each lists itself and its 64 neighbours at one bit, and two fingerprints are at most two
   bits apart exactly if they list a common one. At most 65 do so, and each is linked to the smallest.

Defined results: null, empty and blank texts have no words and fingerprint zero, which links like
any other; a text with fewer words than a run is one run; repeated rows are documents of their own; a null id
takes part, but never names a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from percurso.frames import stored
from percurso.llm.map_texts import map_texts
from percurso.operators.graph import connected_components
from percurso.operators.joins import salted_join

BITS = 64
WORDS = 3
SEED = 42
DISTANCE = 2
MOST_PARTITIONS = 4
CROWD = 64
AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = WORDS) -> int:
    """The fingerprint of a text as an unsigned integer; A-Z count as lower case."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(found) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    total = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + AT_ONCE], ends[i:i + AT_ONCE])], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def signed(value: int) -> int:
    """The 64-bit integer with the same bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def set_together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for all pairs of bits; the diagonal has single bits."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    cells = (prints.select("print").mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BITS * BITS)
    out[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return out.reshape(BITS, BITS)


def group_bits(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, each grown by the bit most correlated with it."""
    share = np.diag(together) / count
    spread = np.sqrt(share * (1 - share)) + 1e-9
    alike = np.abs(together / count - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < (BITS - part + parts - 1) // parts:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def allocate(groups: list[list[int]], share: np.ndarray, count: int) -> tuple[float, list[int]]:
    """The expected work and the thresholds of least work for ``groups`` of bits.

    Work is the keys looked up plus the pairs expected to meet. Two fingerprints differ in a bit
    with a chance of ``2 * share * (1 - share)``.
    """
    best = {0: (0.0, [])}
    for group in groups:
        differ = [min(0.999, 2 * share[b] * (1 - share[b])) for b in group]
        chances = [prod(1 - d for d in differ)]
        for t in range(1, DISTANCE + 1):  # by the odds of each bit, as if bits were independent
            chances.append(chances[-1] * sum(d / (1 - d) for d in differ) / t)
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (work, chosen) in best.items():
            for t in range(-1, DISTANCE + 1):
                more = sum(comb(len(group), k) for k in range(t + 1)) * count + sum(chances[:t + 1]) * count * count / 2
                if used + t not in step or work + more < step[used + t][0]:
                    step[used + t] = work + more, [*chosen, t]
        best = step
    return best[DISTANCE - len(groups) + 1]


def search_plan(prints: DataFrame) -> list[tuple[int, list[int]]]:
    """For every partition in use: the mask of its bits, and the changes that a probe tries."""
    together, count = set_together(prints), max(1, prints.count())
    share = np.diag(together) / count
    options = []
    for parts in range(1, MOST_PARTITIONS + 1):
        groups = group_bits(together, count, parts)
        options.append((*allocate(groups, share, count), groups))
    _, thresholds, groups = min(options, key=lambda o: o[0])
    return [(sum(1 << b for b in group), [sum(1 << b for b in flipped) for k in range(t + 1) for flipped in combinations(group, k)])
            for t, group in zip(thresholds, groups) if t >= 0]


def links(prints: DataFrame) -> DataFrame:
    """Pairs (``src``, ``dst``) that connect all distinct ``print`` values at most ``DISTANCE`` bits apart."""
    plan = search_plan(prints)

    def keys(changes: Callable[[list[int]], list[int]]) -> DataFrame:
        def key(part: int, mask: int, change: int) -> Column:
            value = F.col("print").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(change)))
            return F.struct(F.lit(part).alias("part"), value.alias("value"))
        made = [key(part, mask, change) for part, (mask, tried) in enumerate(plan) for change in changes(tried)]
        return prints.select("print", F.explode(F.array(*made)).alias("key")).select("print", "key.*")

    own, probes, at = keys(lambda tried: [0]), keys(lambda tried: tried), ["part", "value"]
    crowds = stored(own.groupBy(*at).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select(*at), "crowded-keys")
    calm = salted_join(own, crowds, at, how="left_anti", spread=["print"]).withColumnRenamed("print", "other")
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    met = (salted_join(probes, calm, at, spread=["print"]).filter((F.col("print") < F.col("other")) & (apart <= DISTANCE))
           .select(F.col("print").alias("src"), F.col("other").alias("dst")))

    crowded = salted_join(probes, crowds, at, how="left_semi", spread=["print"]).select("print").distinct()
    near = F.array(*[F.col("print").bitwiseXOR(F.lit(signed(b))) for b in (0, *(1 << b for b in range(BITS)))])
    listed = crowded.select("print", F.explode(near).alias("near"))
    common = listed.groupBy("near").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
    joined = common.select(F.explode("prints").alias("src"), F.array_min("prints").alias("dst")).filter("src <> dst")
    return met.unionByName(joined).distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       words: int = WORDS) -> DataFrame:
    """Every row's id, its ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id in reach."""
    def start() -> Callable[[str], tuple]:
        return lambda text: (signed(fingerprint(text, words)),)

    made = stored(map_texts(docs, start, "print long", id_col, text_col).withColumnRenamed(id_col, "doc"), "fingerprints")
    prints = stored(made.groupBy("print").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    labels = stored(connected_components(links(prints), prints.select(F.col("print").alias("v")))
                    .withColumnRenamed("v", "print").join(prints, "print"), "labels")
    named = labels.groupBy("label").agg(F.min("first").alias("component_id"))
    of_print = salted_join(labels.select("print", "label"), named, "label", spread=["print"]).select("print", "component_id")
    return salted_join(made, of_print, "print", spread=["doc"]).select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
