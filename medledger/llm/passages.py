"""Long passages that stand more than once in a corpus, found by sorting suffixes, and cut out.

Two equal strings of ``length`` bytes also agree in the place of their least hashed part of ``PART`` bytes. Texts are
therefore cut into pieces, one for each such part with the strings around it, and only pieces with the same part can
hold equal strings. Equal pieces are settled by counting them. Of the others, all that share a part meet in
one task, which sorts their suffixes by the difference-cover algorithm: it sorts the triples at two of
every three places, recurses on their names, merges the remaining suffixes, and compares neighbours over ``length`` bytes.
Where too many different pieces share a part, each of their strings becomes a piece of its own and is counted.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import share_package
from medledger.session import work_root

PART = 128
BYTES_AT_ONCE = 1 << 20
MOST_SORTED = 1 << 20  # suffixes sorted at once; three names of so many fit into one 64-bit number
CLASS_BYTES = 1 << 19  # pieces with one part that are sorted together
BUCKET_BYTES = 1 << 22
_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
PIECE = "struct<part: long, digest: long, start: int, strings: int>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of positive numbers, in order; at most ``MOST_SORTED``, none larger than that."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    base = int(s.max()) + 1
    places = np.arange(n + (n % 3 == 1))  # a text whose length leaves one over gets an empty triple as its mark
    ones, twos = places[places % 3 == 1], places[places % 3 == 2]
    sampled = np.concatenate([ones, twos])
    triples = (s[sampled] * base + s[sampled + 1]) * base + s[sampled + 2]
    order = np.argsort(triples)
    new = np.append(True, triples[order[1:]] != triples[order[:-1]])
    names = np.empty(len(sampled), np.int64)
    names[order] = np.cumsum(new)
    if not new.all():
        order = suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    cover = sampled[order]
    cover = cover[cover < n]
    span = len(sampled) + 1
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * span + rank[rest + 1])]
    # how many of the remaining suffixes stand before each sampled one
    before = np.empty(len(cover), np.int64)
    after_one = cover % 3 == 1
    one, two = cover[after_one], cover[~after_one]
    before[after_one] = np.searchsorted(s[rest] * span + rank[rest + 1], s[one] * span + rank[one + 1])
    before[~after_one] = np.searchsorted((s[rest] * base + s[rest + 1]) * span + rank[rest + 2], (s[two] * base + s[two + 1]) * span + rank[two + 2])
    merged = np.full(n, -1)
    merged[before + np.arange(len(cover))] = cover
    merged[merged < 0] = rest
    return merged


def repeated_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` bytes at each place also stands elsewhere in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    whole = np.repeat(ends, sizes) - np.arange(len(data)) >= length
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[whole[order]]
    first, second = order[:-1], order[1:]
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    for at in [0, *range(length - 8, 0, -8)]:
        same = words[first + at] == words[second + at]
        first, second = first[same], second[same]
    repeated = np.zeros(len(data), bool)
    repeated[first] = repeated[second] = True
    return [repeated[end - size : end] for end, size in zip(ends, sizes)]


def _powers(count: int, factor: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Cutter:
    """Cuts texts into pieces by the least hashed part of each string of ``length`` bytes."""

    def __init__(self, length: int, part: int):
        self.length, self.part = length, part
        self.up = _powers(BYTES_AT_ONCE + length, _STEP)
        self.down = _powers(BYTES_AT_ONCE + length, pow(_STEP, -1, 1 << 64))

    def pieces(self, text: bytes) -> list[tuple[np.ndarray, ...]]:
        """Hash of the part, digest, start and number of strings of every piece, in runs of arrays."""
        return [self._block(text[at : at + BYTES_AT_ONCE + self.length - 1], at) for at in range(0, len(text) - self.length + 1, BYTES_AT_ONCE)]

    def _block(self, text: bytes, offset: int) -> tuple[np.ndarray, ...]:
        n, part, width = len(text), self.part, self.length - self.part + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * self.up[:n], out=sums[1:])
        hashes = (sums[part:] - sums[:-part]) * self.down[: n - part + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        # the place in the low half gives the first of equal hashes
        keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.append(keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()[: len(keys) - width + 1]
        least = np.minimum(ahead, np.minimum.accumulate(rows, 1).ravel()[width - 1 : len(keys)]) & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least))
        digest, more = xxhash.xxh3_64_intdigest, self.length - 1
        digests = np.array([digest(text[a : b + more]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
        return hashes[least[starts].astype(np.int64)].view(np.int64), digests.view(np.int64), (starts + offset).astype(np.int32), (ends - starts).astype(np.int32)


def _arrays(lists: list[list[tuple[np.ndarray, ...]]]) -> pa.Array:
    """One list of pieces per text."""
    runs = [run for own in lists for run in own]
    columns = [np.concatenate([run[i] for run in runs]) if runs else np.zeros(0, kind) for i, kind in enumerate((np.int64, np.int64, np.int32, np.int32))]
    ends = np.cumsum([0] + [sum(len(run[0]) for run in own) for own in lists]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["part", "digest", "start", "strings"]))


def _cut(texts: DataFrame, kept: str, length: int, part: int) -> DataFrame:
    """``texts`` with the list column ``pieces`` in the place of ``text``, their last column; ``kept`` is the DDL of the others."""

    def cut(batches):
        cutter = Cutter(length, part)
        for batch in batches:
            pieces = _arrays([cutter.pieces(t.as_py()) for t in batch.columns[-1]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pieces], names=[*batch.schema.names[:-1], "pieces"])

    return texts.mapInArrow(cut, f"{kept}, pieces array<{PIECE}>")


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _strings_in_large_classes(pieces: DataFrame, length: int) -> DataFrame:
    """Strings of ``pieces`` that stand more than once, by counting every string: ``text_no``, ``start``, ``strings``."""
    pieces = pieces.select("text_no", "start", "copies", "text").dropDuplicates(["text_no", "start"])  # repeated rows give a piece again
    cut = _cut(pieces, "text_no long, start int, copies long", length, length)
    strings = cut.select("text_no", "copies", F.col("start").alias("first"), F.explode("pieces").alias("p")).select("text_no", "copies", (F.col("first") + F.col("p.start")).alias("start"), "p.part", "p.digest")
    several = strings.groupBy("part", "digest").agg(F.sum("copies").alias("n")).where("n > 1")
    return strings.join(several, ["part", "digest"], "left_semi").select("text_no", "start", F.lit(1).alias("strings"))


def compare_bucket(pieces: pa.Table, length: int) -> pa.Table:
    """The runs of strings in ``pieces`` that also stand in another piece or place, class by class."""
    pieces = pieces.sort_by([("part", "ascending"), ("text_no", "ascending"), ("start", "ascending")])
    numbers, starts = pieces["text_no"].to_numpy(), pieces["start"].to_numpy()
    pieces = pieces.filter(pa.array(np.append(True, (numbers[1:] != numbers[:-1]) | (starts[1:] != starts[:-1]))))  # repeated rows give a piece again
    parts, texts = pieces["part"].to_numpy(), pieces["text"].to_pylist()
    ends = np.append(np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)).tolist()  # of the classes
    sizes = np.cumsum([0] + [len(t) for t in texts])
    found, begin = [], 0
    for end, following in zip(ends, [*ends[1:], None]):
        if following and sizes[following] - sizes[begin] <= MOST_SORTED:
            continue  # the next class still fits in
        for row, repeated in enumerate(repeated_strings(texts[begin:end], length), begin):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
            found.append((np.full(len(edges) // 2, row), edges[::2], edges[1::2] - edges[::2]))
        begin = end
    rows, first, counts = (np.concatenate(x) for x in zip(*found))
    return pa.table({"text_no": pieces["text_no"].to_numpy()[rows], "start": (pieces["start"].to_numpy()[rows] + first).astype(np.int32), "strings": counts.astype(np.int32)})


def _sorted_classes(pieces: DataFrame, total: int, length: int) -> DataFrame:
    """Strings of ``pieces`` that also stand in another place, by sorting the suffixes of each class of pieces."""
    buckets = F.lit(-(-total // BUCKET_BYTES) or 1)
    return (pieces.select("text_no", "start", "part", "text", F.pmod(F.xxhash64("part"), buckets).alias("bucket"))
            .groupBy("bucket").applyInArrow(lambda table: compare_bucket(table, length), "text_no long, start int, strings int"))


def _taken_out(texts: DataFrame, length: int, with_text: bool) -> DataFrame:
    """For each row's ``text`` and list of ``runs`` (start and number of repeated strings): what is left after the cuts."""
    fields = {"n_removed": "long", "n_spans": "long", "kept_sha256": "string"} | ({"kept": "binary"} if with_text else {})
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def take(batches):
        for batch in batches:
            out: list[tuple] = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer(text.as_py(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                starts = runs.values.field("start").to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + runs.values.field("strings").to_numpy() + length - 1, -1)
                covered = np.cumsum(edges[:-1]) > 0
                left = data[~covered].tobytes()
                spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                out.append((int(covered.sum()), spans, hashlib.sha256(left).hexdigest(), left))
            columns = [pa.array([row[i] for row in out], types[kind]) for i, kind in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column("h1"), batch.column("h2"), *columns], names=["h1", "h2", *fields])

    return texts.select("h1", "h2", "text", "runs").mapInArrow(take, ", ".join(["h1 long, h2 long", *[f"{name} {kind}" for name, kind in fields.items()]]))


def cut_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, with_text: bool = False) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte is removed that lies in a string of ``length`` bytes (at least ``PART``) which also starts elsewhere, in
    the same text or another. Strings lie within one text and are judged on the texts as given, so no copy is
    kept. ``with_text`` adds ``kept``, the bytes that are left (UTF-8, though a cut may split a
    character). A null text counts as empty, shorter texts stay whole, and repeated rows are copies of each
    other. An empty table gives an empty result.
    """
    share_package(df.sparkSession)
    folder = f"{work_root(df.sparkSession)}/passages-{uuid.uuid4().hex}"
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = df.select(F.col(f"`{key}`").alias("id"), content.alias("text")).withColumns({"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")})
    long = rows.where(F.octet_length("text") >= length)
    kind = rows.schema["id"].dataType.simpleString()

    # equal texts are one from here on
    cut = _cut(long.select("id", "h1", "h2", "text"), f"id {kind}, h1 long, h2 long", length, PART)
    texts = _saved(cut.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("pieces").alias("pieces"))
                   .withColumn("text_no", F.monotonically_increasing_id()), f"{folder}/texts")
    pieces = texts.select("text_no", "copies", F.inline("pieces"))
    # written first: the join with a table as it stands can divide a part that very many texts share
    shared = _saved(pieces.groupBy("part").agg(F.sum("copies").alias("n")).where("n > 1").select("part"), f"{folder}/parts")
    pieces = _saved(pieces.join(shared, "part", "left_semi"), f"{folder}/pieces")
    counted = _saved(pieces.groupBy("part", "digest").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_no", "start", "strings")).alias("at")), f"{folder}/counted")

    # different pieces with the same part, unless all of them are known to repeat
    size = F.col("at.strings") + length - 1
    classes = counted.groupBy("part").agg(F.count("*").alias("n"), F.min("copies").alias("least"), F.sum(size).alias("size")).where("n > 1 and least = 1")
    wanted = counted.join(classes.select("part", "size"), "part").select("part", "copies", "size", "at.*")
    wanted = wanted.groupBy("text_no").agg(F.collect_list(F.struct("part", "copies", "size", "start", "strings")).alias("wanted")).join(texts.select("text_no", "id", "h1", "h2"), "text_no")
    found = long.alias("l").join(wanted.alias("w"), (F.col("l.h1") == F.col("w.h1")) & (F.col("l.h2") == F.col("w.h2")) & F.col("l.id").eqNullSafe(F.col("w.id")))
    unsettled = found.select("text_no", "text", F.inline("wanted")).withColumn("text", F.substring("text", F.col("start") + 1, F.col("strings") + length - 1))
    unsettled = _saved(unsettled, f"{folder}/unsettled")
    total = unsettled.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = _sorted_classes(unsettled.where(F.col("size") <= CLASS_BYTES), total, length).unionByName(_strings_in_large_classes(unsettled.where(F.col("size") > CLASS_BYTES), length))

    # what is known of each text, and what is left of it
    copied = pieces.join(counted.where("copies > 1").select("part", "digest"), ["part", "digest"], "left_semi").select("text_no", "start", "strings")
    runs = copied.unionByName(runs).groupBy("text_no").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    hit = texts.select("text_no", "id", "h1", "h2").join(runs, "text_no")
    found = long.alias("l").join(hit.alias("w"), (F.col("l.h1") == F.col("w.h1")) & (F.col("l.h2") == F.col("w.h2")) & F.col("l.id").eqNullSafe(F.col("w.id")))
    left = _taken_out(found.select("l.h1", "l.h2", "text", "runs"), length, with_text).dropDuplicates(["h1", "h2"])
    every = rows.select("id", "h1", "h2", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"), *[F.col("text").alias("whole_text")] * with_text)
    joined = every.join(left, ["h1", "h2"], "left")
    none = F.lit(0).cast("long")
    return joined.select(F.col("id").alias(key), "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
                         *[F.coalesce("kept", "whole_text").alias("kept")] * with_text)
