"""Token ids of a corpus in compact binary files.

A file is a row of blocks, each readable by itself.  A block ranks its ids by
frequency, so that common ones are small numbers, and stores the ranks in
1 to 4 bytes each; their lengths stand apart in control bytes, four to a
byte, which one table lookup turns into positions.  Layout, little-endian:

    magic "TIDS" | documents u4 | ids u4 | distinct ids u4 | data bytes u4
    doc_id i8 per document | ids per document u4
    distinct ids by falling frequency u4 | control bytes | data bytes | "\\n"

Every document ends with an end id.  Files follow ascending doc_id order.

Odd input: a null or empty text holds only the end id; a null doc_id is stored
as the lowest 64-bit integer and comes first; repeated rows are all written.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.storage import saved
from tallykit.session import new_folder
from tallykit.sources.tables import read_table

END_ID = 0
NO_DOC_ID = -(1 << 63)
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"TIDS"

#: Ids gathered before a block is closed; a document is never split.
BLOCK_IDS = 1 << 21

#: Characters encoded at a time, which bounds a task's memory.
_SLICE_CHARS = 1 << 21

#: Words whose ids a worker remembers before it starts afresh.
_MOST_WORDS = 1_000_000

#: New words merged in one call.
_TOGETHER = 256

#: Byte-level vocabularies write bytes that print in Latin-1 as these characters,
#: and the others, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

_SPACE_SIGN = chr(_BYTE_SIGNS[0x20])

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _signs(text: str) -> str:
    """A text of letters and spaces as byte-level vocabularies write it."""
    return text.replace(" ", _SPACE_SIGN) if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_SIGNS)


class WordEncoder:
    """Encodes texts through a remembered encoding of every word.

    Byte-level tokenizers never join characters across a single space between
    two words, so a text's ids are those of its words, each taken with the
    space before it.  Texts with longer white space are encoded as a whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        space = _SPACE_SIGN
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        spanning = [i for t, i in vocabulary.items() if space in t.lstrip(space)]
        if any(re.search(r"[^\W\d_] ", self.tokenizer.decode([i])) for i in spanning):
            raise ValueError("tokens of this tokenizer span several words")
        #: Which ids begin with a space.
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for t, i in vocabulary.items() if t.startswith(space)]] = True
        self.marks = dict(zip(("", ".", ",", "\n"), self._ids(["", ".", ",", "\n"])))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _remembered(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with the space before it; single line breaks inside them stand alone."""
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        if len(self.known) + len(new) > _MOST_WORDS:
            self.known = {}
        known = self.known
        broken = [w for w in new if "\n" in w]
        parts = {p for w in broken for p in w.split("\n")}.difference(known)
        letters, marked, others = [], [], []
        for word in chain(parts, (w for w in new if "\n" not in w) if broken else new):
            if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
                letters.append(word)
            elif word[-1:] in (".", ",") and word[1:-1].isalpha() and (word[0] == " " or word[0].isalpha()):
                marked.append(word)
            else:
                others.append(word)
        self._learn_letters(list({w[:-1] for w in marked}.union(letters).difference(known)))
        for word in marked:
            known[word] = known[word[:-1]] + self.marks[word[-1]]
        known.update(zip(others, self._ids(others)))
        for word in broken:
            known[word] = self.marks["\n"].join(map(known.__getitem__, word.split("\n")))
        return [known[w] if ids is None else ids for w, ids in zip(words, found)]

    def _learn_letters(self, words: list[str]) -> None:
        """Remember words of letters, which go straight to the merges.

        Many that follow a space are merged in one go: no merge crosses a space.
        """
        spaced = sorted([w for w in words if w[0] == " "], key=str.isascii)
        for word in words:
            if word[0] != " ":
                self.known[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(_signs(word))]).tobytes()
        for k in range(0, len(spaced), _TOGETHER):
            some = spaced[k : k + _TOGETHER]
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(_signs("".join(some)))], "<u4")
            data = ids.tobytes()
            bounds = (4 * np.flatnonzero(self.begins[ids])).tolist() + [len(data)]
            self.known.update(zip(some, [data[a:b] for a, b in pairwise(bounds)], strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, each followed by the end id."""
        spaced = pc.match_substring_regex(texts, r"[\s\v\p{Z}\x{85}]{2}|^ | $").to_numpy(zero_copy_only=False)
        whole = iter(self._ids(texts.filter(pa.array(spaced)).to_pylist()))
        split = pc.split_pattern(texts.filter(pa.array(~spaced)), " ")
        words = split.flatten().dictionary_encode()
        starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        codes = words.indices.to_numpy().astype(np.int64)
        listed = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts, places = np.unique(codes[starts], return_inverse=True)
        codes[starts] = len(listed) + places
        pieces = self._remembered([" " + w for w in listed] + [listed[i] for i in firsts])
        flat = np.frombuffer(b"".join(pieces), "<u4")
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        ends = np.cumsum(counts)
        ids = flat[np.repeat(begins[codes] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = iter(np.split(ids, (ends - counts)[starts][1:]) if len(starts) else ())
        end = np.array([END_ID], "<u4")
        return [np.append(np.frombuffer(next(whole), "<u4") if s else next(bounds), end) for s in spaced]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, with all it has learnt in earlier tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def pack(doc_ids: list[int], token_ids: list[np.ndarray]) -> bytes:
    """One block of documents."""
    ids = np.concatenate(token_ids)
    if ids.max(initial=0) <= BLOCK_IDS:  # small enough to be places in an array
        places, counts = ids, np.bincount(ids)
        distinct = np.flatnonzero(counts)
        counts = counts[distinct]
    else:
        distinct, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.zeros(max(len(order), int(places.max(initial=0)) + 1), "<u4")
    rank[distinct[order] if places is ids else order] = np.arange(len(order))
    ranks = rank[places]
    extra = (ranks >> 8 > 0).astype(np.uint8) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    fours[: len(ids)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return b"".join(
        (
            _HEAD.pack(_MAGIC, len(doc_ids), len(ids), len(distinct), len(data)),
            np.array(doc_ids, "<i8").tobytes(),
            np.array([len(t) for t in token_ids], "<u4").tobytes(),
            distinct[order].astype("<u4").tobytes(),
            control.tobytes(),
            data.tobytes(),
        )
    )


def unpack(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of every document of a file, in order."""
    at = 0
    while at < len(content):
        magic, n_docs, n_ids, n_distinct, n_data = _HEAD.unpack_from(content, at)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        at += _HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found

        doc_ids, counts, by_rank = take("<i8", n_docs), take("<u4", n_docs), take("<u4", n_distinct)
        lengths = _LENGTHS[take("u1", -(-n_ids // 4))].ravel()[:n_ids]
        data = np.append(take("u1", n_data), np.zeros(3, np.uint8))
        begins = np.cumsum(lengths) - lengths
        ranks = data[begins].astype(np.uint32)
        for k in range(1, 4):
            if (longer := lengths > k).any():
                ranks[longer] |= data[begins[longer] + k].astype(np.uint32) << np.uint32(8 * k)
        ids = by_rank[ranks]
        yield from zip(doc_ids.tolist(), np.split(ids, np.cumsum(counts)[:-1]))
        at += 1  # the line feed after each block


def _slices(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Ranges of rows with about ``_SLICE_CHARS`` bytes each, one row at least."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + _SLICE_CHARS, "right")))
        yield at, end
        at = end


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text and write ``path`` as token files in ascending doc_id order.

    Documents are range-partitioned by doc_id, so each task writes its own
    stretch of the order; Spark's committed text output keeps half-written
    files of failed tasks out of the result.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        doc_ids: list[int] = []
        token_ids: list[np.ndarray] = []
        gathered = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, token_ids)], pa.binary())], ["block"])

        for batch in batches:
            texts = batch.column("text").cast(pa.string())
            keys = batch.column("doc_id").to_pylist()
            for a, b in _slices(texts):
                doc_ids += keys[a:b]
                found = encoder.encode(texts.slice(a, b - a))
                token_ids += found
                gathered += sum(map(len, found))
                if gathered >= BLOCK_IDS:
                    yield block()
                    doc_ids, token_ids, gathered = [], [], 0
        if doc_ids:
            yield block()

    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option("maxRecordsPerFile", 0).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before it.  Only one total per
    file is summed in order.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                part = int(re.match(r"part-(\d+)", name.rpartition("/")[2])[1])
                found = [(d, len(i), zlib.crc32(i.astype("<u4").tobytes())) for d, i in unpack(content.as_py())]
                doc_ids, counts, sums = (np.array(x, np.int64) for x in zip(*found)) if found else ((), (), ())
                before = np.cumsum(counts, dtype=np.int64) - counts if found else ()
                columns = [np.full(len(doc_ids), part), doc_ids, before, counts, sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["part", "doc_id", "before", "n_tokens", "ids_crc32"]
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "part long, doc_id long, before long, n_tokens long, ids_crc32 long"
    rows = saved(files.mapInArrow(documents, schema), "token-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")
    )
    return rows.join(parts, "part").select(
        F.when(F.col("doc_id") != NO_DOC_ID, F.col("doc_id")).alias("doc_id"),
        (F.col("first") + F.col("before")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; default: environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file, path)
    return read_token_files(spark, path)
