"""Near-duplicates by SimHash, linked through shared neighbours of fingerprints.

Two 64-bit fingerprints that differ in at most 2r bits have a common
neighbour within r bits of both.  Every distinct fingerprint therefore lists
all its neighbours within half the allowed distance; a shuffle brings equal
neighbours together, and links are made inside these small groups.

Odd input: a null or blank text has fingerprint zero and links like any
other; rows without a doc_id are fingerprinted, and never removed as copies;
repeated rows of a document stand or fall together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.components import connected_components
from tallykit.llm.storage import saved
from tallykit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_CHUNK = 1 << 15


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), _SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return documents.select("doc_id", of("text").alias("fingerprint"))


def _near_masks(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Verified links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` holds each fingerprint once, so a neighbour has at most as
    many members as there are masks, whatever the data.  Any two members of a
    group are within ``max_bits``, and a chain through them joins them all.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: neighbours lie half-way")
    masks = F.array(*[F.lit(m) for m in _near_masks(max_bits // 2)])
    near = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("neighbour")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("neighbour").orderBy("fingerprint"))
    return (
        near.select(F.col("fingerprint").alias("a"), before.alias("b"))
        .where("b is not null")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id reachable over links."""
    prints = saved(fingerprints(documents, size), "fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    components = saved(placed.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without all but the first (lowest doc_id) of each near-duplicate group."""
    copies = near_duplicates(documents, size, max_bits).where("doc_id <> component_id")
    return documents.join(saved(copies.select("doc_id").distinct(), "copies"), "doc_id", "left_anti").select(
        documents.columns
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
