"""Find credentials in texts, also those that only show when their parts stand together."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import with_batch_columns

# Parts that are secrets by themselves. Spans run from start to end, in code points, end excluded.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Weak candidates: each is common in harmless text, and is reported only beside its counterparts.
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]{3,})""", re.IGNORECASE | re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/=_-])", re.ASCII)
LABELLED = re.compile(r"""(?:password|passwd|secret(?:_?(?:access_?)?key)?|token|api_?key|private_?key|(?<![A-Z])(?:pass(?:phrase|code)?|pwd))["']?\x20*[:=]\x20*["']?(?![a-z0-9+.:-]+://)"""
                      r"""(?:-----BEGIN[A-Z\x20]*-----(?:[^-]|-(?!----))*-----END[A-Z\x20]*-----|(?<=")[^"\n]{3,}(?=")|(?<=')[^'\n]{3,}(?=')|[^\s"'<>,;&]{3,})""", re.IGNORECASE | re.ASCII)
# Any scheme will do if the address carries a user's password.
ENDPOINT = re.compile(r"(?:\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://|(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*://(?=[^\s/?#\"'<>:]*:[^\s/?#\"'<>]+@))[^\s\"'<>]+", re.ASCII)
URL_PASSWORD = re.compile(r"://[^\s/?#\"'<>:]*:([^\s/?#\"'<>]+)@", re.ASCII)

KINDS = ("assign", "access", "hex", "account", "opaque", "endpoint", "labelled", "url_password")
STRONG_SECRETS, IDENTIFIERS = {"assign", "hex"}, {"access", "account"}
SCOPE_CHARS = 400


# A long hexadecimal run shows as a short one among every third character, which is quicker to look for.
HEX_THIRDS = re.compile(r"[0-9a-f]{8}").search


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what is a secret by itself; kinds are places in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if HEX_THIRDS(text[::3]):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def linked_spans(text: str, base: list[tuple[int, int, int]], scope: int = SCOPE_CHARS) -> list[tuple[int, int, int]]:
    """Weak candidates that the other parts of a credential stand next to.

    The scope of a part is its span widened by ``scope`` characters. Scopes are joined with the
    sorted starts of the other parts. An opaque string counts if an identifier is in scope, a short
    labelled value or the password in an address if an identifier or endpoint is, and an identifier or
    endpoint if a secret is: a strong one or a weak one that itself counts.
    """
    signs = ":" in text or "=" in text
    long_words = any(len(word) >= 32 for word in text.split())
    weak = {3: [m.span() for m in ACCOUNT.finditer(text)] if signs else [], 4: [m.span() for m in OPAQUE.finditer(text)] if long_words else [],
            5: [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []}
    covered = [(a, b) for a, _, b in base]

    def near(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
        others = sorted(others)
        longest = max((b - a for a, b in others), default=0)
        starts = [a for a, _ in others]
        kept = []
        for a, b in spans:
            i = bisect_left(starts, a - scope - longest)
            while i < len(others) and others[i][0] <= b + scope:
                if others[i][1] >= a - scope and others[i] != (a, b):
                    kept.append((a, b))
                    break
                i += 1
        return kept

    opaque = [s for s in weak[4] if not _overlaps(s, covered)]
    identifiers = weak[3] + [(a, b) for a, kind, b in base if KINDS[kind] in IDENTIFIERS]
    counterparts = identifiers + weak[5]
    labelled = [m.span() for m in LABELLED.finditer(text)] if signs and counterparts else []
    passwords = [m.span(1) for m in URL_PASSWORD.finditer(text)] if weak[5] else []
    counted = {4: near(opaque, identifiers), 6: near([s for s in labelled if not _within(s, covered)], counterparts), 7: near(passwords, weak[5])}
    secrets = [s for spans in counted.values() for s in spans] + [(a, b) for a, kind, b in base if KINDS[kind] in STRONG_SECRETS]
    counted |= {3: near(weak[3], secrets), 5: near(weak[5], secrets)}
    return sorted((a, kind, b) for kind, spans in counted.items() for a, b in spans)


def _overlaps(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    """Whether a span meets one of the sorted ``others``."""
    i = bisect_left(others, (span[1],))
    return any(b > span[0] for _, b in others[max(0, i - 3) : i])


def _within(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    """Whether a span lies in one of the sorted ``others``."""
    i = bisect_left(others, (span[0] + 1,))
    return any(b >= span[1] for _, b in others[max(0, i - 3) : i])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def scan_secrets(df: DataFrame, text: str = "text", scope: int = SCOPE_CHARS, drop_text: bool = False) -> DataFrame:
    """``df`` with the credentials of each whole text, as counts and as a list of spans.

    Adds ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (a digest of the spans that are secrets
    by themselves) and ``spans``: those and the linked weak ones as ``kind:start:end``, in code points,
    by start. Null and empty texts have none, and repeated rows the same ones. Existing columns of these names are
    replaced. An empty table gives an empty one.
    """

    def make():
        def compute(texts: pa.Array) -> list:
            columns: list[list] = [[], [], [], [], []]
            for value in texts:
                content = value.as_py() or ""
                base = base_spans(content)
                kinds = [kind for _, kind, _ in base]
                spans = sorted(base + linked_spans(content, base, scope))
                row = (kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))
                for column, x in zip(columns, row):
                    column.append(x)
            return columns

        return compute

    return with_batch_columns(df, [text], "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", make, drop_inputs=drop_text)


def redact_secrets(df: DataFrame, text: str = "text", scope: int = SCOPE_CHARS, mask: str = "[secret]") -> DataFrame:
    """``df`` with every credential in ``text`` replaced by ``mask``; clean and null texts stay as they are.

    Overlapping spans are masked as one. Endpoints and account names that stand beside a secret are
    left in, but for a password in the address: without their secret they give no access.
    """

    def clean(content: str | None) -> str | None:
        if not content:
            return content
        base = base_spans(content)
        spans = [(a, b) for a, kind, b in sorted(base + linked_spans(content, base, scope)) if kind not in (3, 5)]
        out, at = [], 0
        for a, b in spans:
            if a >= at:
                out += [content[at:a], mask]
            at = max(at, b)
        return "".join([*out, content[at:]]) if spans else content

    return with_batch_columns(df, [text], f"{text} string", lambda: lambda texts: [[clean(t.as_py()) for t in texts]]).select(*[F.col(f"`{c}`") for c in df.columns])
