"""Find personal data by fixed patterns and by a trained character tagger.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual forms.  A tagger trained on windows with labelled spans adds those
written differently, such as phone numbers without a country code.  All
these kinds contain a digit or an ``@``, so only windows around such
characters are read; their scores are merged and decoded as a whole.

Odd input: null and empty texts hold nothing; repeated rows are searched one
by one; without any labelled window, only the patterns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.columns import span_list
from tallykit.llm.span_tagger import WINDOW, SpanTagger, char_classes
from tallykit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: Labelled windows the tagger is trained on, at most.
TRAINING_WINDOWS = 3000

#: A span that only the tagger finds has at least this many digits, or an ``@``.
LEAST_DIGITS = 7

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
_SPANS = "array<struct<start:int,end:int,kind:string>>"

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each ``@`` is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = len(text[done:at]) - len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end(), "email"
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns; they never overlap within a kind."""
    if not _HINT.search(text):
        return []
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return found


def _windows(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Windows around digits and ``@`` with the patterns' spans, unless one reaches beyond its window."""
    spans: dict[int, list[Span]] = {}
    for a, b, kind in pattern_spans(text):
        for start in range(a // WINDOW * WINDOW, b, WINDOW):
            spans.setdefault(start, []).append((a - start, b - start, kind))
    hint = _HINT.search(text)
    while hint:
        start = hint.start() // WINDOW * WINDOW
        own = spans.get(start, [])
        if all(0 <= a and b <= WINDOW for a, b, _ in own):
            yield text[start : start + WINDOW], own
        hint = _HINT.search(text, start + WINDOW)


def labelled_windows(documents: DataFrame, most: int = TRAINING_WINDOWS) -> DataFrame:
    """(text, spans): up to ``most`` different windows around digits and ``@``, labelled by the patterns.

    Those with the smallest hashes are taken, so the choice is the same in every
    run.  A count of windows by the length of their hash tells beforehand how small
    it must be; only about twice ``most`` windows then leave the tasks, however many
    tasks there are.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [w for text in batch["text"] if text for w in _windows(text)]
            yield pd.DataFrame(rows, columns=["text", "spans"])

    windows = documents.select("text").mapInPandas(cut, f"text string, spans {_SPANS}")
    windows = windows.withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 1))
    windows = windows.withColumn("bits", F.length(F.bin("hash")))
    by_bits = windows.groupBy("bits").agg(F.approx_count_distinct("hash").alias("n")).orderBy("bits").collect()  # 63 rows at most
    found, bits = 0, 0
    for row in by_bits:
        if found < 1.2 * most:
            found, bits = found + row["n"], row["bits"]
    small = windows.where(F.col("bits") <= bits).groupBy("hash", "text").agg(F.min("spans").alias("spans"))
    return small.orderBy("hash", "text").limit(most).select("text", "spans")


def _without_country_code(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The window with the ``+`` and first number of its first phone number taken off."""
    for start, end, kind in spans:
        if kind == "phone" and (m := re.match(r"\+[0-9]+[\x20]", text[start:end])):
            cut = m.end()
            moved = [(a - cut * (a > start), b - cut * (b > start), k) for a, b, k in spans]
            return text[:start] + text[start + cut :], moved
    return text, spans


def train_tagger(windows: list[tuple[str, list[Span]]], steps: int = 400) -> SpanTagger:
    """A tagger trained on labelled windows, a part of them with phone numbers in short form."""
    tagger = SpanTagger(KINDS)
    x, y = np.zeros((len(windows), WINDOW), np.int64), np.zeros((len(windows), WINDOW), np.int64)
    for row, (text, spans) in enumerate(windows):
        if row % 3 == 0:
            text, spans = _without_country_code(text, spans)
        x[row, : len(text)] = char_classes(text)
        y[row, : len(text)] = tagger.tags(sorted(spans), len(text))
    return tagger.fit(x, y, steps)


def added_spans(tagger: SpanTagger, text: str, known: list[Span]) -> list[Span]:
    """Spans that only the tagger finds: apart from the known ones, with enough digits or an ``@``."""
    near = [m.start() for m in _HINT.finditer(text)]
    covered = np.zeros(len(text) + 1, bool)
    for start, end, _ in known:
        covered[start:end] = True
    open_places = [p for p in near if not covered[p]]
    if not open_places:
        return []
    found = []
    for start, end, kind in tagger.find(text, open_places):
        part = text[start:end]
        if not covered[start:end].any() and ("@" in part or sum(map(str.isdigit, part)) >= LEAST_DIGITS):
            found.append((start, end, kind))
    return found


def find_personal_data(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """(doc_id, known, added): spans of the patterns, and those only the tagger finds."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                known = pattern_spans(text or "")
                rows.append((doc_id, known, added_spans(tagger, text or "", known) if tagger else []))
            yield pd.DataFrame(rows, columns=["doc_id", "known", "added"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(search, f"doc_id long, known {_SPANS}, added {_SPANS}")


def trained_on(documents: DataFrame) -> SpanTagger | None:
    """A tagger trained on windows of these documents; none if they hold no digit or ``@``."""
    windows = [(r["text"], [tuple(s) for s in r["spans"]]) for r in labelled_windows(documents).collect()]
    return train_tagger(windows) if windows else None


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; other columns stay."""
    tagger = trained_on(documents)

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([mask(t, tagger) for t in texts], dtype=object)

    return documents.select(*[masked(documents[c]).alias(c) if c == "text" else documents[c] for c in documents.columns])


def mask(text: str | None, tagger: SpanTagger | None) -> str | None:
    """``text`` with its personal data replaced; overlapping spans become one."""
    if not text or not _HINT.search(text):
        return text
    known = pattern_spans(text)
    out, done = [], 0
    for start, end, kind in sorted(known + (added_spans(tagger, text, known) if tagger else [])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind the patterns find, and all spans."""
    documents = read_table(spark, data_dir, "documents")

    def number(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents, trained_on(documents)).select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(span_list(F.col("known"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("known", "added"), KINDS).alias("spans"),
    )
