"""Removing personal data and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A term that stands in the same texts as one of these values, and seldom in
others, reveals the value even when that is removed.  How much it reveals is
measured by information content: the mutual information of value and term as a
share of the value's own information.  Terms above the threshold are replaced
too, wherever they stand in the texts that hold the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.llm.storage import small_side, stored
from surgelens.llm.words import byte_chunks, word_hashes

KINDS = ["email", "ip", "card", "phone", "term"]
LEAST_TEXTS = 3
DISCLOSURE = 0.9
SKETCH_BITS = 20
HELD_WORDS = 1 << 20

# An address can only start where a run of its characters does, or right after
# another address; the same holds for digits.  This keeps long runs linear.
_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL_NEXT = re.compile(_ADDRESS)
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _ADDRESS)
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) in code points, by kind and start."""
    spans = []
    if "@" in text:
        found = EMAIL.search(text)
        while found:
            spans.append((0, *found.span()))
            found = EMAIL_NEXT.match(text, found.end()) or EMAIL.search(text, found.end())
    if first := _DIGIT.search(text):
        at = first.start()
        spans += [(1, *m.span()) for m in IP.finditer(text, at) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
        for m in CARD.finditer(text, at):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def text_hashes(text: str) -> np.ndarray:
    """Hashes of a text's lower-cased words, in order."""
    _, data, offsets = next(byte_chunks(pa.array([text])))
    return word_hashes(data, offsets)[0].view(np.int64)


MENTIONS = "doc_id long, text_key long, sketch long, values array<string>, words array<long>"


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold personal data: its values, all other words, and a sketch
    of the text that near copies mostly share."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["doc_id", "text_key", "sketch", "values", "words"])

    for batch in batches:
        rows, held = [], 0
        for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text and (spans := personal_spans(text)):
                hashes = text_hashes(text)
                starts = np.array([m.start() for m in WORD.finditer(text)])
                other = np.ones(len(hashes), bool)
                for _, a, b in spans:
                    other[np.searchsorted(starts, a, "right") - 1 : np.searchsorted(starts, b)] = False
                words = np.unique(hashes[other])
                rows.append((doc_id, key, int(hashes.min()), sorted({text[a:b].lower() for _, a, b in spans}), words))
                held += len(words)
                if held > HELD_WORDS:
                    yield as_batch(rows)
                    rows, held = [], 0
        yield as_batch(rows)


def _text_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): texts that hold each of the given terms, and all texts at NULL.

    Words are first checked against the terms' leading bits, of which there
    are at most a million whatever the number of terms.
    """
    lead = np.zeros(1 << SKETCH_BITS, bool)
    lead[[r[0] for r in terms.select(F.shiftrightunsigned("term", 64 - SKETCH_BITS).cast("int")).distinct().collect()]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_chunks(batch.column(0)):
                hashes, first = word_hashes(data, offsets)
                chosen = np.flatnonzero(lead[hashes >> np.uint64(64 - SKETCH_BITS)])
                row, word = np.searchsorted(first, chosen, "right"), hashes[chosen].view(np.int64)
                order = np.lexsort((row, word))
                row, word = row[order], word[order]
                again = np.zeros(len(row), bool)
                again[1:] = (row[1:] == row[:-1]) & (word[1:] == word[:-1])
                found, n = np.unique(word[~again], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([*found.tolist(), None], pa.int64()), pa.array([*n.tolist(), len(offsets) - 1], pa.int64())], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(mentions: DataFrame, texts: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(value, term): terms that give a value away.

    Evidence are at least ``LEAST_TEXTS`` unrelated texts with both, and half
    of the different texts with both must differ in their sketch, so that
    copies of one text are no evidence.  Values and terms that cannot reach
    this by themselves are dropped before the two are brought together.
    """
    copies = mentions.groupBy("text_key").agg(F.min("sketch").alias("sketch"), F.count("*").alias("rows"))
    each = lambda column, name: mentions.select("text_key", F.explode(column).alias(name)).distinct().join(copies, "text_key")
    unrelated = F.countDistinct("sketch").alias("unrelated")
    values = each("values", "value").groupBy("value").agg(unrelated, F.sum("rows").alias("value_rows")).where(F.col("unrelated") >= LEAST_TEXTS)
    values = stored(values.drop("unrelated"), "values")
    if values.isEmpty():
        return values.select("value", F.lit(0).cast("long").alias("term"))
    held = stored(each("values", "value").join(values, "value").select("text_key", "value", "value_rows"), "held")
    words = stored(each("words", "term").join(held.select("text_key").distinct(), "text_key", "left_semi"), "words")
    terms = words.groupBy("term").agg(unrelated, F.sum("rows").alias("most")).where(F.col("unrelated") >= LEAST_TEXTS)
    terms = stored(terms.drop("unrelated"), "terms")
    counts = stored(_text_counts(texts, terms), "counts")
    total = counts.where("term IS NULL").first().n

    def reveals(both: str, value_rows: Column) -> Column:
        # log p(value | term) / log p(value) = 1 - mutual information / information
        return F.log(F.least(F.lit(1.0), F.col(both) / F.col("n"))) >= (1 - disclosure) * F.log(value_rows / total)

    rarest = F.lit(values.agg(F.min("value_rows")).first()[0])
    terms = terms.join(counts, "term").where(reveals("most", rarest)).select("term", "n")
    pairs = words.join(terms, "term").join(held, "text_key").groupBy("value", "term", "value_rows", "n")
    pairs = pairs.agg(unrelated, F.count("*").alias("different"), F.sum("rows").alias("both"))
    evident = (F.col("unrelated") >= LEAST_TEXTS) & (2 * F.col("unrelated") >= F.col("different"))
    return pairs.where(evident & reveals("both", F.col("value_rows"))).select("value", "term")


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end), in code points by kind and
    start, and ``sanitised``, the text with each span replaced by its kind.

    NULL texts stay NULL, without spans.  Overlapping spans are replaced as
    one.  Columns named ``spans`` and ``sanitised`` are replaced.
    """
    docs = docs.drop("spans", "sanitised")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    mentions = stored(keyed.mapInArrow(_mentions, MENTIONS), "mentions")
    rules = revealing_terms(mentions, keyed, disclosure)
    hidden = mentions.select("doc_id", "text_key", "words", F.explode("values").alias("value")).join(rules, "value").where(F.array_contains("words", F.col("term")))
    hidden = hidden.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    hidden = small_side(stored(hidden.agg(F.collect_set("term").alias("_terms")), "hidden"))
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text, terms in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                spans = personal_spans(text or "")
                if terms:
                    chosen = np.isin(text_hashes(text), terms)
                    spans += [(4, *m.span()) for m, c in zip(WORD.finditer(text), chosen) if c]
                found.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans])
                if spans:
                    parts, end = [], 0
                    for a, b, k in sorted((a, b, k) for k, a, b in spans):
                        if a >= end:
                            parts += [text[end:a], f"<{KINDS[k]}>"]
                        end = max(end, b)
                    text = "".join([*parts, text[end:]])
                texts.append(text)
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans, pa.array(texts, pa.string())], [*batch.schema.names[:-1], "spans", "sanitised"])

    joined = docs.join(hidden, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.select(*docs.columns, "_terms").mapInArrow(clean, f"{fields}, spans array<struct<kind:string,start:int,end:int>>, sanitised string")
