"""Divide a table into shards of near equal bytes by a histogram sort.

Rows are ordered by hashes of their text and key. Before any row moves, the exact bytes below candidate
borders are counted in every partition and added up, and the candidates around each wanted border are
refined until one is near enough. Then the rows are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.running import with_running_totals
from medledger.session import work_root

PROBES = 128
KEY_SPACE = 2**63
SORT_KEYS = ("text_key", "row_key", "row")


@dataclass(frozen=True)
class Border:
    """Rows belong below a border if their sort keys are below ``at``, compared key by key."""

    at: tuple[int, ...]

    def is_below(self) -> Column:
        """Whether a row stands before this border."""
        below = F.lit(False)
        for name, value in reversed(list(zip(SORT_KEYS, self.at))):
            value = min(value, KEY_SPACE - 1)
            below = (F.col(name) < value) | ((F.col(name) == value) & below)
        return below


@dataclass
class _Search:
    """Where a border is sought: rows with the keys ``prefix``, whose next key is in [low, high)."""

    goal: float
    prefix: tuple[int, ...] = ()
    low: int = 0
    high: int = KEY_SPACE
    below: int = 0  # bytes of the rows before (prefix, low)


def part_width(low: int, high: int) -> int:
    """The width of the parts that a round counts between two keys."""
    return max(1, -(-(high - low) // PROBES))


def find_borders(rows: DataFrame, shards: int, tolerance: float = 0.01) -> list[Border]:
    """``shards`` - 1 borders between parts of near equal ``size``.

    ``rows`` has the ``SORT_KEYS``, each from 0 to 2**63 - 1, and ``size``. A border is taken once the bytes
    below it are within ``tolerance`` of a shard from its goal. Rows with equal first keys are divided
    only if no border beside them is near enough; then the search goes on in their next key. Each
    round counts all open searches in one job that returns at most ``PROBES`` sums for each.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    goals = [total * (i + 1) / shards for i in range(shards - 1)]
    near = tolerance * total / shards
    found: dict[float, Border] = {}
    searches = [_Search(goal) for goal in dict.fromkeys(goals)]
    while searches:
        # searches in the same place share their counts
        places = list(dict.fromkeys((s.prefix, s.low, s.high) for s in searches))
        place = F.lit(None).cast("int")
        probe = F.lit(None).cast("long")
        for i, (prefix, low, high) in enumerate(places):
            key = F.col(SORT_KEYS[len(prefix)])
            here = (key >= low) & (key <= high - 1)
            for name, value in zip(SORT_KEYS, prefix):
                here = here & (F.col(name) == value)
            place = F.when(here, F.lit(i)).otherwise(place)
            probe = F.when(here, F.expr(f"({SORT_KEYS[len(prefix)]} - {low}L) div {part_width(low, high)}L")).otherwise(probe)
        counted = rows.select(place.alias("place"), probe.alias("probe"), "size").where("place is not null").groupBy("place", "probe").agg(F.sum("size").alias("bytes")).collect()
        sums: dict[int, dict[int, int]] = {}
        for r in counted:
            sums.setdefault(r.place, {})[r.probe] = r.bytes
        still = []
        for s in searches:
            step, below = part_width(s.low, s.high), s.below
            for probe_at, size in sorted(sums.get(places.index((s.prefix, s.low, s.high)), {}).items()):
                start = s.low + probe_at * step
                if below + size < s.goal:
                    below += size
                    continue
                # the goal lies within this part
                options = [(s.goal - below, start), (below + size - s.goal, start + step)]
                distance, at = min(options)
                if distance <= near or (step == 1 and len(s.prefix) == len(SORT_KEYS) - 1):
                    found[s.goal] = Border((*s.prefix, at))
                elif step == 1:
                    still.append(_Search(s.goal, (*s.prefix, start), below=below))
                else:
                    still.append(_Search(s.goal, s.prefix, start, min(start + step, s.high), below))
                break
            else:
                found[s.goal] = Border((*s.prefix, s.high))
        searches = still
    return [found[goal] for goal in goals]


def shard_rows(df: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text", tolerance: float = 0.01) -> DataFrame:
    """Each row's ``shard`` and ``slot`` (gapless from 0), so that shards hold near equal bytes.

    Also gives ``key``, ``size`` (bytes of the text and one more) and ``text_crc32``. Equal texts stand
    together and share a shard, unless they are too large a part of one. A null text counts as empty. Rows
    that agree in key and text are told apart by their place in the input. With fewer rows than
    shards some shards stay empty; an empty table gives an empty result.
    """
    work_root(df.sparkSession)
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = df.select(F.col(f"`{key}`").alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("crc"),
                     F.shiftrightunsigned(F.xxhash64(content), 1).alias("text_key"), F.shiftrightunsigned(F.xxhash64(f"`{key}`"), 1).alias("row_key"),
                     F.monotonically_increasing_id().alias("row")).checkpoint()
    shard = F.lit(0)
    for border in find_borders(rows, shards, tolerance):
        shard = shard + F.when(border.is_below(), 0).otherwise(1)
    placed = with_running_totals(rows.withColumn("shard", shard), ["shard"], F.col("row_key"), [F.col(k) for k in SORT_KEYS], {"slot": F.lit(1)})
    return placed.select(F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
