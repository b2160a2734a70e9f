"""Byte-level BPE encoding and decoding of a text column.

All distinct pre-tokens of an Arrow batch are encoded together, in one linked list of tokens with
a border around each pre-token. A queue holds one bucket of list positions per merge rank, and a
two-level bitmap finds the next rank in use with two find-first-set steps. Entries that an earlier
merge made stale are skipped when their bucket comes up. A pre-token of n bytes takes about n steps
instead of n squared, so texts without spaces are no problem.
"""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medledger.llm.batches import with_batch_columns

# The split pattern that belongs to the vocabulary files; Splitter finds the same pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHARS_AT_ONCE = 1_500_000
CHARS_TO_MERGE = 8_000_000  # new pre-tokens of so much text are merged together
KNOWN_PIECES = 100_000
KNOWN_CHARS = 20_000_000
# A pre-token never holds a blank that follows a word, so texts can be cut before one.
BREAK = re.compile(r"(?<=\S) ")
WORD_BITS = 256
NONE = np.int32(2**31 - 1)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from the lines ``<base64 token> <rank>`` of a vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def parts_of(text: str) -> list[str]:
    """A text cut into parts of about ``CHARS_AT_ONCE`` characters, with the pre-tokens of the whole text."""
    parts, start = [], 0
    while cut := BREAK.search(text, start + CHARS_AT_ONCE):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class Splitter:
    """Finds the starts of pre-tokens in arrays of code points."""

    OTHER, LETTER, NUMBER, SPACE = range(4)

    def __init__(self) -> None:
        import regex

        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.kinds = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((self.LETTER, r"\p{L}+"), (self.NUMBER, r"\p{N}+"), (self.SPACE, r"\s+")):
            for run in regex.findall(pattern, every):
                self.kinds[np.frombuffer(run.encode("utf-32-le"), "<u4")] = kind

    def starts(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Whether a pre-token starts at each code point; ``text_starts`` marks where texts begin."""
        n = len(codes)
        kind = self.kinds[codes]
        start = np.ones(n, bool)
        start[1:] = kind[1:] != kind[:-1]
        start[text_starts] = True
        begins = np.zeros(n + 1, bool)
        begins[text_starts] = True
        begins[n] = True
        # The last white space before a word stands alone, or belongs to the word if it is a blank.
        last = np.flatnonzero((kind[:-1] == self.SPACE) & (kind[1:] != self.SPACE) & ~begins[1:n])
        start[last] = True
        blank = last[codes[last] == 32] + 1
        start[blank] = False
        # A contraction ('s, 're) starts at an apostrophe that starts a piece of its own.
        quote = np.flatnonzero((codes == 39) & start)
        for letters in ("s", "t", "m", "d", "re", "ve", "ll"):
            k = len(letters)
            at = quote[quote + k < n]
            for i, letter in enumerate(letters, 1):
                at = at[(codes[at + i] == ord(letter)) & ~begins[at + i]]
            start[at + 1] = False
            after = at + k + 1
            start[after[after < n]] = True
        return start


class RankQueue:
    """Arrays of list positions by merge rank; ``pop`` gives the smallest rank in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for a, b, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            high, low = divmod(rank, WORD_BITS)
            self.words[high] = self.words.get(high, 0) | 1 << low
            self.summary |= 1 << high

    def pop(self) -> tuple[int, np.ndarray]:
        high = (self.summary & -self.summary).bit_length() - 1
        word = self.words[high]
        rank = high * WORD_BITS + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.summary &= self.summary - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Merger:
    """Encodes many pre-tokens at once by the merge ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.size = size
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        keys = np.array(left, np.int64) * size + np.array(right, np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.array(merged, np.int32)[order], NONE)
        # The smallest rank of a merge that a token takes part in. If it is above the token's own
        # rank, making the token at one place can't put off making it at another.
        smallest = np.full(size, NONE)
        np.minimum.at(smallest, np.array(left, np.int64), merged)
        np.minimum.at(smallest, np.array(right, np.int64), merged)
        self.steady = smallest > np.arange(size)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NONE)

    def _puts_off(self, rank: int, at: np.ndarray, ids: np.ndarray, following: np.ndarray, before: np.ndarray) -> bool:
        """Whether one of these merges opens a merge of smaller rank, which has to come before the next."""
        taken, front = following[at], before[at]
        none = len(ids) - 1
        joined = np.append(False, front[1:] == taken[:-1])
        after = np.where(following[taken] == none, NONE, self.rank_of(np.full(len(at), rank), ids[following[taken]]))
        earlier = np.where(front == none, NONE, self.rank_of(np.where(joined, rank, ids[front]), np.full(len(at), rank)))
        return bool((np.minimum(after, earlier) < rank).any())

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, one after another, and their number in each piece."""
        known = [self.ranks.get(p) for p in pieces]
        # a piece that is a token as a whole needs no merges and takes one place in the list
        sizes = np.array([1 if k is not None else len(p) for k, p in zip(known, pieces)], np.int64)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        n = len(piece)
        data = b"".join(b"\0" if k is not None else p for k, p in zip(known, pieces))
        ids = self.single[np.frombuffer(data, np.uint8)]
        begins = np.cumsum(sizes) - sizes
        whole = np.array([k is not None for k in known], bool)
        ids[begins[whole]] = [k for k in known if k is not None]
        following = np.arange(1, n + 2, dtype=np.int32)  # position n stands for no token
        before = np.arange(-1, n, dtype=np.int32)
        edge = np.ones(n + 1, bool)
        edge[1:n] = piece[1:] != piece[:-1]
        following[:n][edge[1:]] = n
        before[edge] = n
        ids = np.append(ids, np.int32(0))
        due = np.full(n + 1, NONE)
        inner = np.flatnonzero(~edge[1:])
        due[inner] = self.rank_of(ids[inner], ids[inner + 1])
        queue = RankQueue()
        ready = inner[due[inner] != NONE].astype(np.int32)
        if len(ready):
            queue.push(ready, due[ready])
        gone = np.zeros(n + 1, bool)
        while queue.summary:
            rank, at = queue.pop()
            at = at[due[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                linked = following[at[:-1]] == at[1:]
                if linked.any():  # of overlapping pairs (aaa) every second one merges
                    index = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.append(True, ~linked), index, 0))
                    at = at[(index - first) % 2 == 0]
                if not self.steady[rank]:
                    one = np.append(True, piece[at[1:]] != piece[at[:-1]])
                    if not one.all() and self._puts_off(rank, at, ids, following, before):
                        queue.push(at[~one], np.full(int((~one).sum()), rank, np.int32))
                        at = at[one]
            taken = following[at]
            after = following[taken]
            ids[at] = rank
            gone[taken] = True
            due[taken] = NONE
            following[at] = after
            before[after] = at
            front = before[at]
            fresh = np.where(after == n, NONE, self.rank_of(ids[at], ids[after]))
            due[at] = fresh
            some = front != n
            front, own = front[some], at[some]
            earlier = self.rank_of(ids[front], ids[own])
            due[front] = earlier
            positions, ranks = np.append(at, front), np.append(fresh, earlier)
            valid = ranks != NONE
            if valid.any():
                queue.push(positions[valid], ranks[valid])
        left = ~gone[:n]
        return ids[:n][left], np.bincount(piece[left], minlength=len(pieces))


class ByteBpe:
    """Encodes batches of whole texts and decodes ids; remembers the pieces it met lately."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.splitter, self.merger = Splitter(), Merger(ranks)
        tokens = [b""] * self.merger.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        weights = np.random.default_rng(7).integers(1, 2**63, 65, np.uint64)
        self.weights = weights * np.uint64(2) + np.uint64(1)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.chars = 0
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _slot(self, piece: str, missing: list[bytes]) -> int:
        slot = self.slots.get(piece)
        if slot is None:
            slot = self.slots[piece] = len(self.slots)
            self.chars += len(piece)
            missing.append(piece.encode("utf-8", "replace"))
        return slot

    def _pieces(self, texts: list[str], missing: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every piece, and the number of pieces of each text; new pieces join ``missing``.

        Pieces are grouped by a hash. Each is then compared with the first of its group, and looked up by itself
        if it differs.
        """
        lengths = np.array([len(t) for t in texts])
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        begins = np.flatnonzero(self.splitter.starts(codes, text_starts))
        sizes = np.diff(begins, append=len(codes))
        at = np.arange(len(codes))
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * self.weights[(at - np.repeat(begins, sizes)) % len(self.weights)]
        mixed ^= mixed >> np.uint64(29)
        keys = np.add.reduceat(mixed * self.weights[0], begins)
        del mixed
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        at += np.repeat(begins[first][inverse] - begins, sizes)
        alike = np.logical_and.reduceat(codes == codes[np.minimum(at, len(codes) - 1)], begins) & (sizes == sizes[first][inverse])

        def slot(i: int) -> int:
            return self._slot(joined[begins[i] : begins[i] + sizes[i]], missing)

        slots = np.array([slot(i) for i in first.tolist()], np.int32)[inverse]
        for i in np.flatnonzero(~alike).tolist():
            slots[i] = slot(i)
        owner = np.searchsorted(np.cumsum(lengths), begins, "right")
        return slots, np.bincount(owner, minlength=len(texts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and their number in each text.

        Memory beside the texts and ids is bounded by ``CHARS_TO_MERGE`` and the longest text.
        """
        done, begin, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= CHARS_TO_MERGE or end == len(texts):
                done.append(self._encode_some(texts[begin:end]))
                begin, chars = end, 0
        return tuple(map(np.concatenate, zip(*done))) if done else (np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _encode_some(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.slots) > KNOWN_PIECES or self.chars > KNOWN_CHARS:
            self.forget()
        missing: list[bytes] = []
        parts, part, chars = [], [], 0
        cut = [parts_of(text) for text in texts]
        for text in chain.from_iterable(cut):
            part.append(text)
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                parts.append(self._pieces(part, missing))
                part, chars = [], 0
        if chars:
            parts.append(self._pieces(part, missing))
        elif part:
            parts.append((np.zeros(0, np.int32), np.zeros(len(part), np.int64)))
        if missing:
            ids, counts = self.merger.encode(missing)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, ids)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for slots, pieces in parts:
            sizes = self.counts[slots]
            ids.append(gather(self.ids, self.starts[slots], sizes))
            total = np.append(0, np.cumsum(sizes))
            counts.append(np.diff(total[np.append(0, np.cumsum(pieces))]))
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        return np.concatenate(ids), np.bincount(owner, np.concatenate(counts), len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.offsets[ids], self.lengths[ids]).tobytes()


_coders: dict[bytes, ByteBpe] = {}


def _coder(vocabulary: bytes) -> ByteBpe:
    """The coder of a vocabulary, built once per Python worker."""
    key = hashlib.sha256(vocabulary).digest()
    if key not in _coders:
        _coders[key] = ByteBpe(read_ranks(vocabulary))
    return _coders[key]


def _vocabulary(df: DataFrame, path: str):
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids", check: str | None = None, drop_text: bool = False) -> DataFrame:
    """``df`` with the array column ``ids``: the token ids of each whole text, without special tokens.

    The vocabulary file is read where the job is submitted and sent to each executor once (about
    a megabyte). With ``check``, a boolean column of that name tells whether decoding the ids gives the
    text again. A null or empty text has no tokens. Rows are independent: repeats are encoded
    each time, an empty table gives an empty one, and existing columns of these names are replaced.
    """
    shared = _vocabulary(df, vocabulary_path)

    def make():
        coder = _coder(shared.value)

        def compute(column: pa.Array) -> list:
            texts = [t or "" for t in column.to_pylist()]
            found, counts = coder.encode(texts)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.int32)))
            if not check:
                return [lists]
            return [lists, [coder.decode(found[a:b]) == t.encode() for a, b, t in zip(offsets, offsets[1:], texts)]]

        return compute

    return with_batch_columns(df, [text], f"{ids} array<int>" + (f", {check} boolean" if check else ""), make, drop_inputs=drop_text)


def decode_ids(df: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the binary column ``text``: the bytes that the token ids stand for.

    A null list gives null, an empty one no bytes. An id beyond the vocabulary is an error.
    """
    shared = _vocabulary(df, vocabulary_path)

    def make():
        decode = _coder(shared.value).decode
        return lambda lists: [[decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in lists]]

    return with_batch_columns(df, [ids], f"{text} binary", make)


def token_digests(df: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Each text encoded and its ids decoded again, reduced to counts and digests.

    Adds ``n_tokens``, ``ids_sha256`` (over the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (over the decoded bytes) and leaves the text out. This compares tokenisers or
    checks a round trip without writing the ids. Null and empty texts have no tokens.
    """
    shared = _vocabulary(df, vocabulary_path)

    def make():
        coder = _coder(shared.value)

        def compute(texts: pa.Array) -> list:
            found, counts = coder.encode([t or "" for t in texts.to_pylist()])
            ids, decoded, at = [], [], 0
            for count in counts.tolist():
                own = found[at : at + count]
                at += count
                ids.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(own)).hexdigest())
            return [counts.tolist(), ids, decoded]

        return compute

    return with_batch_columns(df, [text], "n_tokens long, ids_sha256 string, decoded_sha256 string", make, drop_inputs=True)
