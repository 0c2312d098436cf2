"""Finding passwords, keys and tokens in texts.

Known forms are found by pattern.  Secrets of unknown form look random: a
window slides over every long string of one character class, and spans whose
windows have a high Shannon entropy are reported unless an allow-list knows
them as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
# Bits per character that random strings of the class exceed in some window.
CLASSES = {
    "hexadecimal": (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{%d,}" % WINDOW), 3.0),
    "base64": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}" % WINDOW), 3.7),
}
ALLOWED = [
    r"[A-Za-z]+",
    r"[0-9]+",
    # Words and short numbers joined as in paths, names and dates.
    r"/*(?:[A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,4})(?:[-_/+]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))*[-_/+]*",
    # Random identifiers that are public by purpose.
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    # Alphabets written out.
    r"(?i:0123456789abcdef)+",
    r"(?:ABCDEFGHIJKLMNOPQRSTUVWXYZ|abcdefghijklmnopqrstuvwxyz|0123456789|[+/_-])+",
]

# Any text with a finding matches this; most texts do not.
SUSPECT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|[A-Za-z0-9+/_-]{%d}""" % WINDOW
_UNIT = 1 << 32


def _step(count: int) -> int:
    """How much n log n grows from ``count`` to the next number, in whole
    units, so that adding and removing characters leaves no rounding behind."""
    return round(_UNIT * (count + 1) * log2(count + 1)) - (round(_UNIT * count * log2(count)) if count else 0)


_STEPS = [_step(n) for n in range(WINDOW + 1)]


def random_spans(text: str, least: float) -> list[tuple[int, int]]:
    """Spans of ``text`` covered by windows of ``least`` bits a character or more.

    A window's entropy is log W - (sum of n log n) / W over its character
    counts.  Sliding by one changes two counts.
    """
    most = round(_UNIT * WINDOW * (log2(WINDOW) - least))
    counts: dict[str, int] = {}
    spans: list[list[int]] = []
    total = 0
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += _STEPS[n]
        counts[char] = n + 1
        if end > WINDOW:
            char = text[end - WINDOW - 1]
            counts[char] -= 1
            total -= _STEPS[counts[char]]
        if end >= WINDOW and total <= most:
            if spans and spans[-1][1] >= end - WINDOW:
                spans[-1][1] = end
            else:
                spans.append([end - WINDOW, end])
    return [(a, b) for a, b in spans]


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points, ascending."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    spans += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    found = set()
    for form, least in CLASSES.values():
        for run in form.finditer(text):
            if not allowed.fullmatch(run[0]):
                at = run.start()
                found |= {(at + a, 3, at + b) for a, b in random_spans(run[0], least) if not allowed.fullmatch(run[0], a, b)}
    end = 0
    for a, kind, b in sorted(found, key=lambda s: (s[0], -s[2])):
        if b > end:
            spans.append((a, kind, b))
            end = b
    return sorted(spans)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) by start.

    ``allowed`` lists patterns of harmless strings; they silence the entropy
    findings that they match as a whole, never the known forms.  NULL and empty
    texts have none.  An existing column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    at = docs.columns.index("text")
    pattern = "|".join(f"(?:{form})" for form in allowed) or r"(?!)"
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(pattern)
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row in pc.indices_nonzero(pc.match_substring_regex(batch.column(at), SUSPECT).fill_null(False)).to_pylist():
                found[row] = [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in secret_spans(batch.column(at)[row].as_py(), harmless)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, spans)], [*batch.schema.names, "secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scan, f"{fields}, secrets array<struct<kind:string,start:int,end:int>>")
