"""Licences in documents, found by set similarity with known wordings.

Two searches run over every text's words.  Fixed phrases (``mit license``)
are located word by word.  Known wordings, from one-line notices to whole
licences, are joined with all blocks of words that contain at least
``CONTAINMENT`` of a wording's distinct words, since people shorten and reword
them.  The join is exact.  Words are ordered by their frequency in the corpus,
rarest first.  A block that lacks every word of a wording's short rare prefix
cannot reach the threshold, so an index from prefix words to wordings names the
pairs to look at; of these, the ones that have too few words left from their
first common word on are dropped uncompared.

Odd input: a null or empty text has no words; repeated rows are scanned one
by one; an empty table gives an empty result; a very long text is read in blocks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.license_texts import WORDINGS
from tallykit.sources.tables import read_table

#: Fixed phrases and the licences they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Share of a wording's distinct words that a block must contain.
CONTAINMENT = 0.85

#: Words in the smallest block; long wordings have larger ones, doubled until they fill half of one.
#: A new block starts every half, so whatever fills up to half of one fits whole into some block.
BLOCK_WORDS = 64

_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)
_SCHEMA = (
    "doc_id long, n_words long, places array<struct<word:long,label:string>>,"
    " notices array<struct<word:long,size:long,label:string,score:double>>"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def word_frequencies(documents: DataFrame, vocabulary: Sequence[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a small vocabulary occurs."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}, columns=["word", "n"])

    counted = documents.select("text").mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def block_words(wording: str) -> int:
    """Words in the blocks that a wording is compared with."""
    size = BLOCK_WORDS
    while size < 2 * len(words_of(wording)):
        size *= 2
    return size


class NoticeSearch:
    """Finds fixed phrases and blocks that contain most of a known wording."""

    def __init__(self, wordings: Sequence[tuple[str, str]], frequencies: dict[bytes, int]) -> None:
        self.phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
        vocabulary = {w for _, wording in wordings for w in words_of(wording)}
        self.ranks = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w)))}
        self.wordings = []
        self.index: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for label, wording in wordings:
            ranked = sorted(set(words_of(wording)), key=self.ranks.__getitem__)
            need = math.ceil(CONTAINMENT * len(ranked))
            for position, word in enumerate(ranked[: len(ranked) - need + 1]):
                self.index[word].append((len(self.wordings), position))
            self.wordings.append((label, [self.ranks[w] for w in ranked], need, block_words(wording)))

    def places(self, words: list[bytes]) -> list[dict]:
        """Every place where a phrase's words stand next to each other."""
        found = []
        for phrase, label in self.phrases:
            at = -1
            for _ in range(words.count(phrase[-1])):
                at = words.index(phrase[-1], at + 1)
                start = at - len(phrase) + 1
                if start >= 0 and words[start : at + 1] == phrase:
                    found.append({"word": start, "label": label})
        return found

    def _pairs(self, words: list[bytes]) -> dict[tuple[int, int], int]:
        """(wording, start of block) of all pairs that share a prefix word, with the first one's position."""
        pairs: dict[tuple[int, int], int] = {}
        for i, word in enumerate(words):
            if word in self.index:
                for wording, position in self.index[word]:
                    half = self.wordings[wording][3] // 2
                    for start in {i // half * half, max(0, i // half - 1) * half}:
                        pairs[wording, start] = min(position, pairs.get((wording, start), position))
        return pairs

    def notices(self, words: list[bytes]) -> list[dict]:
        """Every block that contains most of a wording, with the share contained."""
        if self.index.keys().isdisjoint(words):
            return []
        found = []
        blocks: dict[tuple[int, int], list[int]] = {}
        for (wording, start), position in sorted(self._pairs(words).items()):
            label, ranked, need, size = self.wordings[wording]
            if (start, size) not in blocks:
                known = {self.ranks[w] for w in words[start : start + size] if w in self.ranks}
                blocks[start, size] = sorted(known)
            block = blocks[start, size]
            left = len(block) - bisect_left(block, ranked[position])
            if min(left, len(ranked) - position) < need:
                continue
            shared = len(set(ranked).intersection(block))
            if shared >= need:
                found.append({"word": start, "size": size, "label": label, "score": shared / len(ranked)})
        return found


def find_notices(documents: DataFrame, wordings: Sequence[tuple[str, str]] = WORDINGS) -> DataFrame:
    """(doc_id, n_words, places, notices) of every document.

    ``places`` are the phrases found, by word number.  ``notices`` are all
    blocks that contain most of one of the ``wordings`` (label, text), by first
    word and size, with the share contained.  The wordings go to every task, so
    their number is bounded by memory; their length is not.
    """
    vocabulary = sorted({w for _, wording in wordings for w in words_of(wording)})
    frequencies = word_frequencies(documents, vocabulary)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = NoticeSearch(wordings, frequencies)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                rows.append((doc_id, len(words), search.places(words), search.notices(words)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "places", "notices"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(scan, _SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences each document names, where its phrases stand, and how sure the scan is."""
    starts = F.transform("places", lambda p: p["word"])
    base = F.transform("places", lambda p: p["label"])
    close = F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, close)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)))
        .alias("score"),
    )
