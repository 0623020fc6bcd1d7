"""Find benchmark items in documents, small changes included.

An item may differ from its copy in a text by a few edits.  Cut into one
piece more than that, at least one piece must have stayed as it was.  All
pieces are searched at once in every text; around each hit the edit distance
to the whole item is computed bit-parallel and decides.  Case is ignored and
white space counts as a space; neither changes positions.

Odd input: null, empty and blank items match nothing, null texts hold
nothing; repeated items are searched once under each of their ids; repeated
documents are reported row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.storage import saved
from tallykit.sources.tables import read_table

#: Edits allowed per character of an item.
ERROR_RATE = 0.06

#: Characters of items searched at once; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000

_WHITE = "\t\n\x0b\x0c\r\x85\xa0\u2028\u2029"
_SCHEMA = "doc_id long, item_id long, start int, end int, distance int"


def plain(text: str | None) -> str:
    """``text`` in lower case and with spaces for white space, as long as before."""
    text = (text or "").replace("İ", "i").lower()
    for white in _WHITE:
        text = text.replace(white, " ")
    return text


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """(offset, piece): ``errors + 1`` nearly equal pieces that make up ``item``."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` closest to ``item``, the first one of equals.

    Myers' bit-parallel recurrence: the bits of two integers hold the rises
    and falls of a whole column of the edit-distance table.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    rise, fall, score = full, 0, len(item)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        eq = places.get(c, 0)
        diagonal = (((eq & rise) + rise) ^ rise) | eq | fall
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if score < best:
            best, end = score, j
    return best, end


class ItemSearch:
    """Searches texts for all items of a block."""

    def __init__(self, items: list[tuple[int | None, str]], rate: float) -> None:
        import ahocorasick

        self.items = [(i, t, int(len(t) * rate)) for i, t in items]
        self.places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, errors) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                self.places.setdefault(piece, []).append((n, offset))
        self.pieces = ahocorasick.Automaton()
        for piece in self.places:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int | None, int, int, int]]:
        """(item_id, start, end, distance) of the best place of every item within its error budget."""
        spots: dict[int, set[int]] = {}
        for last, piece in self.pieces.iter(text):
            for n, offset in self.places[piece]:
                spots.setdefault(n, set()).add(last + 1 - len(piece) - offset)
        for n, starts in spots.items():
            item_id, item, errors = self.items[n]
            best = None
            checked = -1
            for start in sorted(starts):
                if start <= checked:  # the last window reached far enough for this shift
                    continue
                checked = start + errors
                low = max(0, start - errors)
                window = text[low : start + len(item) + 3 * errors]
                if start >= 0 and text.startswith(item, start):
                    found = (0, start + len(item))
                else:
                    distance, end = closest_end(item, window)
                    found = (distance, low + end)
                if found[0] <= errors and (best is None or found < best):
                    best = found
            if best:
                distance, end = best
                back, length = closest_end(item[::-1], text[max(0, end - len(item) - errors) : end][::-1])
                yield item_id, end - (length if back == distance else len(item)), end, distance


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, one at a time on the driver."""
    useful = items.select("item_id", "text").where("trim(text) <> ''").distinct()
    chars = useful.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS)
    numbered = saved(useful.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n, 1)))), "benchmark")
    for block in range(n):
        yield [(r["item_id"], plain(r["text"])) for r in numbered.where(F.col("block") == block).collect()]


def contaminated(documents: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, start, end, distance) for every item found in a document, at its best place."""
    spark = documents.sparkSession

    def matches(block: list[tuple[int | None, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)  # at most about BLOCK_CHARS characters

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searcher = ItemSearch(shared.value, rate)
            for batch in batches:
                found = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) for m in searcher.find(plain(t))]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "start", "end", "distance"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"}
                )

        return documents.select("doc_id", "text").mapInPandas(search, _SCHEMA)

    found = [matches(block) for block in _item_blocks(items)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], _SCHEMA)


def without_benchmark_items(documents: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    A document without a doc_id cannot be named as contaminated and stays.
    """
    dirty = saved(contaminated(documents, items, rate).select("doc_id").distinct(), "contaminated")
    return documents.join(dirty, "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and with how many edits."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
