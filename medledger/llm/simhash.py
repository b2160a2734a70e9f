"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Fingerprints within ``distance`` bits are found without comparing all pairs. The 64 bits are grouped
into partitions of correlated bits, and each partition gets a threshold of its own, such that two
linked fingerprints must be within the threshold in at least one partition. Dynamic programming picks
the thresholds that need the fewest probes and candidates, as estimated from how often each bit is set
over all fingerprints. Copies share a fingerprint and are one node of the search.
"""

from __future__ import annotations

import re
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import share_package, with_batch_columns
from medledger.llm.components import connected_components
from medledger.llm.rows import whole_rows
from medledger.session import work_root

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
TO_LOWER = bytes.maketrans(UPPER, LOWER)
BITS = 64
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in over half of the hashes of the text's word shingles, repeats included."""
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").translate(TO_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at : at + 65536, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 3, drop_text: bool = False) -> DataFrame:
    """``df`` with the long column ``simhash`` (the 64 bits, as a signed number) of each whole text.

    ASCII letters are lower-cased. A text with fewer words than a shingle is hashed whole; a null text,
    or one without words, gets zero. An existing column of that name is replaced.
    """

    def make():
        return lambda texts: [np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64).tolist()]

    return with_batch_columns(df, [text], "simhash long", make, drop_inputs=drop_text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set."""

    def count(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(cells)], names=["cell", "n"])

    rows = prints.select("simhash").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _correlated_groups(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """All bits, dealt into ``groups`` of near equal size with correlated bits together."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, dealt = set(range(BITS)), []
    for g in range(groups):
        size = BITS // groups + (g < BITS % groups)
        own = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(free, key=lambda b: (related[b, own].sum(), -b)))
            free.remove(own[-1])
        dealt.append(sorted(own))
    return dealt


def _close_share(p: np.ndarray, most: int) -> np.ndarray:
    """For each t up to ``most``, the share of pairs that differ in at most t of the bits set with chance p."""
    at = np.zeros(most + 2)
    at[0] = 1
    for q in 2 * p * (1 - p):
        at[1:] = at[1:] * (1 - q) + at[:-1] * q
        at[0] *= 1 - q
    return np.cumsum(at[: most + 1])


def search_plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with a threshold each, cheapest by estimate.

    Two fingerprints within ``distance`` bits are within the threshold of some partition if the
    thresholds plus one sum to more than ``distance``; a threshold of -1 leaves a partition out.
    """
    best = (np.inf, [])
    for groups in range(1, distance + 2):
        bits = _correlated_groups(n, both, groups)
        costs: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in bits:
            close = _close_share(np.diag(both)[own] / n, distance)
            price = [0.0] + [n * sum(comb(len(own), k) for k in range(t + 1)) + n * n / 2 * close[t] * 0.05 for t in range(distance + 1)]
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in costs.items():
                for t in range(-1, distance - spent + 1):
                    option = (cost + price[t + 1], [*chosen, t])
                    step[spent + t + 1] = min(step.get(spent + t + 1, (np.inf, [])), option)
            costs = step
        if costs[distance + 1][0] < best[0]:
            best = (costs[distance + 1][0], list(zip(bits, costs[distance + 1][1])))
    return [(own, t) for own, t in best[1] if t >= 0]


def _probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under its own value of every partition, and under the larger values within the threshold.

    Of two values that differ, one is smaller and is also filed under the other.
    """

    def spread(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (own, threshold) in enumerate(plan):
                values = np.zeros(len(prints), np.uint64)
                for k, bit in enumerate(own):
                    values |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(k)
                for size in range(threshold + 1):
                    for flipped in combinations(range(len(own)), size):
                        other = values ^ np.uint64(sum(1 << k for k in flipped))
                        use = other >= values
                        count = int(use.sum())
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(count, part, np.int32)), pa.array(other[use].view(np.int64)), pa.array(prints[use].view(np.int64))],
                                                         names=["part", "value", "simhash"])

    return prints.select("simhash").mapInArrow(spread, "part int, value long, simhash long")


def _links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close fingerprints connect; at most one per fingerprint."""
    if len(prints) <= 64:
        close = np.bitwise_count(prints[:, None] ^ prints) <= distance
        if close.sum() == len(prints):
            return []
    links, left = [], prints
    while len(left) > 1:
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                found = left[near].tolist()
                left = left[~near]
                frontier += [np.uint64(x) for x in found]
                links += [(int(root), x) for x in found]
    return links


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints, enough to connect all within ``distance`` bits.

    ``prints`` holds distinct values of ``simhash``. A large bucket is cut into blocks, and each pair
    of blocks is a group of its own, so no task holds more than two blocks. A group reports a
    spanning tree of what it finds instead of all pairs. No link is lost, and none is longer.
    """
    share_package(prints.sparkSession)
    n, both = _bit_statistics(prints)
    if n < 2:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    filed = _probes(prints, search_plan(n, both, distance))
    sizes = filed.groupBy("part", "value").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (filed.join(sizes, ["part", "value"]).withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    groups = dealt.groupBy("part", "value", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(F.collect_list("simhash").alias("prints")).where("size(prints) > 1")

    def link(batches):
        for batch in batches:
            pairs = []
            for group in batch.column(0):
                pairs += _links_within(np.sort(group.values.to_numpy(zero_copy_only=False).view(np.uint64)), distance)
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return groups.select("prints").mapInArrow(link, "a long, b long")


def _grouped(df: DataFrame, key: str, text: str, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id``, hash of the text (``content``) and ``simhash``; and for each distinct ``simhash`` the first row of its group.

    The first row (``id`` and ``content`` in ``first``) has the smallest id. Copies are brought down to one row
    per fingerprint before groups are joined, so a large group is no more work than a small one.
    """
    work_root(df.sparkSession)
    rows = df.select(F.col(f"`{key}`").alias("id"), F.xxhash64(f"`{text}`").alias("content"), F.col(f"`{text}`").alias("text"))
    prints = with_fingerprints(rows, "text", shingle, drop_text=True).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "content")).alias("first"))
    roots = connected_components(linked_fingerprints(distinct.select("simhash"), distance)).withColumnRenamed("node", "simhash")
    rooted = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash")).checkpoint()
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints, rooted.select("simhash", "root").join(firsts, "root").checkpoint()


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row (``key``, ``fingerprint``, ``component_id``) per row of ``df``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest key that links reach, the row's own included. Texts without
    words share fingerprint zero. Repeated rows stay; a null key is never the smallest unless its
    whole component has no other. An empty table gives an empty result.
    """
    prints, groups = _grouped(df, key, text, shingle, distance)
    return prints.join(groups, "simhash").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def one_per_group(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``df`` with only the smallest ``key`` of each near-duplicate group left, once.

    Texts without words, null ones included, are one group. A row without a key stays only if its whole group has none.
    An empty table gives an empty one.
    """
    _, groups = _grouped(df, key, text, shingle, distance)
    kept = groups.select(F.col("first.id").alias("kept_id"), F.col("first.content").alias("kept_content")).distinct()
    left = whole_rows(df, key, text).join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content")))
    return left.dropDuplicates(["kept_id", "kept_content"]).select("row.*")
