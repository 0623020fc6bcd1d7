"""Remove every passage of 200 bytes or more that stands anywhere else in the corpus.

Ranking all suffixes would shuffle many times the corpus, so names take the
place of ranks and only what still repeats goes on to a longer prefix:

1. Windows of 200 bytes are gathered by a core of 116 bytes they contain.
   Spark sorts (core, longer name) pairs: neighbours that share the longer name
   repeat as a whole, a core without company is unique, and both are settled.
2. Of the rest, one run of windows per distinct text is named window by
   window at full length, and sorted again; neighbours repeat.

Copies that meet in one task are settled there, and only one of them goes to
where the others are gathered, so a passage that very many texts share fills no
task.

Matches never cross documents, and all are judged on the input text.

Odd input: null and short texts keep everything; a repeated row is a copy, so
its long passages go; rows sharing a doc_id are told apart by a checksum of
their text, which also stands in for a missing doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.storage import saved
from tallykit.llm.text_names import BYTES, LEAST, OTHER_BYTES, Names, anchors, mixed
from tallykit.sources.tables import read_table

# A place packs a text's checksum (24 bits), a start (31) and a run length less one (8).
_MARK, _START = 39, 8
_MARKS = 1 << 24
_STARTS = (1 << 31) - 1

# Rows in which a task looks for copies before it sends them on.
_TOGETHER = 1 << 18


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, doc, mark, text: (doc, mark) tells texts apart even where a doc_id is missing or shared."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("doc"),
        F.pmod(F.crc32(text), F.lit(_MARKS)).alias("mark"),
        text.alias("text"),
    )


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same rows in longer columns, so that copies in one task meet there."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= _TOGETHER:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _settled_here(key: np.ndarray, name: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """(order, first of its key, first of its name, repeated, a key of its own) of rows sorted by key and name."""
    order = np.lexsort((name, key))
    key, name = key[order], name[order]
    first_key = np.append(True, key[1:] != key[:-1])
    first_name = first_key | np.append(True, name[1:] != name[:-1])
    repeated = ~(first_name & np.append(first_name[1:], True))
    own = mixed(mixed(doc[order].view(np.uint64)) ^ place[order].view(np.uint64)).view(np.int64)
    return order, first_key, first_name, repeated, own


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns.values())), list(columns))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, whole, doc, place, repeated, open, moved) for the runs of windows of every text.

    The key is the core for one run of every core in the task.  Runs that the
    task itself finds equal to another are marked and dealt out at random; those
    that share only their core are to be named further: one stays with the core
    (``open``), the others go by their whole name (``moved``).
    """

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                mark = zlib.crc32(data) % _MARKS
                for low, high, core, whole in anchors(data):
                    place = mark << _MARK | low << _START | high - low
                    yield core.view(np.int64), whole.view(np.int64), np.full(len(low), doc), place

    for core, whole, doc, place in _gathered(found()):
        order, first_core, first_whole, repeated, own = _settled_here(core, whole, doc, place)
        core, whole = core[order], whole[order]
        start = np.flatnonzero(first_core)
        size = np.diff(np.append(start, len(core)))
        mixed_core = np.repeat(whole[start] != whole[start + size - 1], size)
        moved = first_whole & ~first_core
        yield _batch(
            key=np.where(first_core, core, np.where(moved, core ^ whole, own)),
            whole=whole, doc=doc[order], place=place[order],
            repeated=repeated, open=first_core & mixed_core, moved=moved,
        )


def _window_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, second, doc, place, repeated) for every window of the runs listed with a text.

    The key is a window's name, but for copies found in the same task, which are
    marked and dealt out at random.  The second name tells chance matches apart.
    """

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("open")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for place in places.as_py():
                    low, more = place >> _START & _STARTS, place & 255
                    window = data[low : low + more + LEAST]
                    name, second = (Names(window, table).all(LEAST) for table in (BYTES, OTHER_BYTES))
                    starts = (place >> _START << _START) + (np.arange(more + 1) << _START)
                    yield name.view(np.int64), (second >> np.uint64(33)).astype(np.int32), np.full(more + 1, doc), starts

    for name, second, doc, place in _gathered(found()):
        order, _, first, repeated, own = _settled_here(name, second, doc, place)
        yield _batch(
            key=np.where(first, name[order], own), second=second[order], doc=doc[order], place=place[order], repeated=repeated
        )


def repeated_starts(keyed: DataFrame) -> DataFrame:
    """(doc, mark, places): where in each text windows start that stand elsewhere too."""
    mark = F.shiftright("place", _MARK)
    runs = keyed.mapInArrow(_runs, "key long, whole long, doc long, place long, repeated boolean, open boolean, moved boolean")
    order = Window.partitionBy("key").orderBy("whole", "doc", "place")
    before, after = F.lag("whole").over(order), F.lead("whole").over(order)
    same_before, same_after = (F.coalesce(w == F.col("whole"), F.lit(False)) for w in (before, after))
    judged = runs.select(
        "doc",
        "place",
        (F.col("repeated") | same_before | same_after).alias("settled"),
        # Of equal runs among others with their core, the first or last is named further.
        (F.col("open") | (F.col("moved") & ~same_before) | (before.isNotNull() & ~same_before) | (after.isNotNull() & ~same_after)).alias("further"),
    )
    some = judged.where("settled or further")
    known = F.collect_set(F.when(F.col("settled"), F.col("place"))).alias("places")
    undecided = F.collect_set(F.when(F.col("further"), F.col("place"))).alias("open")
    texts = saved(some.groupBy("doc", mark.alias("mark")).agg(known, undecided), "repeated-runs")

    windows = (
        keyed.join(texts.where("size(open) > 0").select("doc", "mark", "open"), ["doc", "mark"])
        .select("doc", "text", "open")
        .mapInArrow(_window_names, "key long, second int, doc long, place long, repeated boolean")
    )
    order = Window.partitionBy("key").orderBy("second", "doc", "place")
    company = (F.lag("second").over(order) == F.col("second")) | (F.lead("second").over(order) == F.col("second"))
    repeated = windows.select("doc", "place", (F.col("repeated") | F.coalesce(company, F.lit(False))).alias("repeats"))
    singles = repeated.where("repeats").groupBy("doc", mark.alias("mark")).agg(F.collect_set("place").alias("places"))
    return saved(
        texts.select("doc", "mark", "places").union(singles).groupBy("doc", "mark").agg(F.flatten(F.collect_list("places")).alias("places")),
        "repeated-places",
    )


def removed_spans(size: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of bytes covered by repeated windows."""
    low = places >> _START & _STARTS
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, low + (places & 255) + LEAST, -1)
    covered = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    edges = np.flatnonzero(np.diff(covered))
    return edges[::2], edges[1::2]


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): what is left of every text, and the spans taken out.

    ``kept`` is binary, since a span may begin or end inside a character.
    """
    keyed = _keyed(documents)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                starts, ends = removed_spans(len(text), np.array([] if places is None else places, np.int64))
                edges = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                spans = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
                rows.append((None if pd.isna(doc_id) else doc_id, len(text), kept, spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "removed"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    return keyed.join(repeated_starts(keyed), ["doc", "mark"], "left").select("doc_id", "text", "places").mapInPandas(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of what is left."""

    def length(span: Column) -> Column:
        return span["end"] - span["start"]

    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + length(s)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
