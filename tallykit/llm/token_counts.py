"""How many SentencePiece tokens every text has, huge texts included.

Ordinary texts are encoded whole.  A huge text is cut into chunks that overlap,
so that many tasks share its work, and the chunks' tokens are joined at places
inside the overlaps where both neighbours provably begin a token: between two
characters that no piece of the vocabulary holds side by side, no merge ever
happens, so what lies before cannot change what follows.  An overlap without
such a place is widened until it has one, up to the end of the text.

Odd input: a null or empty text has no bytes and no tokens; repeated rows, equal
ids and null ids are counted row by row; a long run without any safe place (one
endless word, say) becomes one chunk; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.segmentation import SPACE, default_model
from tallykit.sources.tables import read_table

#: Characters of a chunk, and of the overlap between two chunks at first.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 64

#: Tokens that fit the context window of the model to be trained.
TOKEN_LIMIT = 4096

#: Characters encoded in one call, which bounds a task's memory.
_CALL_CHARS = 1 << 21


class ChunkCounter:
    """Counts tokens of whole texts and of chunks with the model's own encoder."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as formats

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        rules = formats.ModelProto.FromString(self.model.serialized_model_proto()).normalizer_spec
        #: Whether the model reads a text character by character, without rewriting it first.
        self.plain = rules.name == "identity" and not rules.remove_extra_whitespaces
        pieces = [
            self.model.id_to_piece(i).replace(SPACE, " ")
            for i in range(self.model.vocab_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        ]
        self.known = set("".join(pieces))
        self.joined = {a + b for p in pieces for a, b in zip(p, p[1:])}

    def safe(self, text: str, at: int) -> bool:
        """Whether every encoding of ``text`` begins a token at character ``at``."""
        before, after = text[at - 1].replace(SPACE, " "), text[at].replace(SPACE, " ")
        return before + after not in self.joined and (before in self.known or after in self.known)

    def meeting_place(self, text: str, start: int, overlap: int) -> tuple[int, int]:
        """First safe place after ``start``, and the end of the overlap that holds it."""
        at = start + 1
        while True:
            end = min(start + overlap, len(text))
            while at < end:
                if self.safe(text, at):
                    return at, end
                at += 1
            if end == len(text):
                return end, end
            overlap *= 2

    def chunks(self, text: str, size: int, overlap: int) -> Iterator[tuple[str, int, int]]:
        """(chunk, from, to): overlapping chunks, and the characters whose tokens each one counts."""
        start = first = 0
        while first < len(text):
            following = start + size
            if not self.plain or following >= len(text):
                meeting = end = len(text)
            else:
                meeting, end = self.meeting_place(text, following, overlap)
            yield text[start:end], first - start, meeting - start
            # A chunk that had to be widened may have passed the next starts.
            start, first = (following, meeting) if end <= following + size else (meeting - 1, meeting)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts."""
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)] if texts else []

    def count_between(self, chunk: str, first: int, last: int) -> int:
        """Tokens of ``chunk`` that begin at characters ``first`` to ``last``, both places being safe."""
        if first == last:
            return 0
        tokens = self.model.encode(chunk, return_type="proto").pieces
        begins = np.fromiter((t.begin for t in tokens), np.int64, len(tokens))
        low = len(chunk[:first].encode()) if first else 0
        high = low + len(chunk[first:last].encode())
        if first and low not in begins or last < len(chunk) and high not in begins:
            raise ValueError("neighbouring chunks begin no token at the same place")
        return int(np.count_nonzero((begins >= low if first else True) & (begins < high)))


_counters: dict[str, ChunkCounter] = {}


def chunk_counter(model_file: str) -> ChunkCounter:
    """This process's counter for a model file."""
    if model_file not in _counters:
        _counters[model_file] = ChunkCounter(model_file)
    return _counters[model_file]


def count_tokens(
    documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document."""
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = chunk_counter(model_file)
        for batch in batches:
            part = batch["text"].str.len().cumsum() // _CALL_CHARS
            n_tokens = [n for _, texts in batch["text"].groupby(part) for n in counter.count(texts.tolist())]
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=n_tokens)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = chunk_counter(model_file)
        for batch in batches:
            for doc_id, n_bytes, name, text in batch.itertuples(index=False):
                for k, (chunk, first, last) in enumerate(counter.chunks(text, chunk_chars, overlap_chars)):
                    yield pd.DataFrame(
                        [(doc_id, n_bytes, name, k, chunk, first, last)],
                        columns=["doc_id", "n_bytes", "name", "k", "chunk", "first", "last"],
                    ).astype({"doc_id": "Int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = chunk_counter(model_file)
        for batch in batches:
            n_tokens = [counter.count_between(*c) for c in batch[["chunk", "first", "last"]].itertuples(index=False)]
            yield batch[["doc_id", "n_bytes", "name", "k"]].assign(n_tokens=n_tokens)

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    ordinary = docs.filter(F.length("text") <= chunk_chars).select("doc_id", n_bytes, "text")
    counted = ordinary.mapInPandas(whole, "doc_id long, n_bytes long, n_tokens long")

    huge = docs.filter(F.length("text") > chunk_chars).select("doc_id", n_bytes, F.sha2("text", 256).alias("name"), "text")
    chunks = huge.mapInPandas(cut, "doc_id long, n_bytes long, name string, k long, chunk string, first long, last long")
    sizes = chunks.repartition("doc_id", "name", "k").mapInPandas(count, "doc_id long, n_bytes long, name string, k long, n_tokens long")
    # Rows with the same id and text have the same chunks; each of them gets its row back.
    copies = F.count(F.when(F.col("k") == 0, 1))
    joined = sizes.groupBy("doc_id", "n_bytes", "name").agg(F.sum("n_tokens").alias("sum"), copies.alias("copies"))
    spliced = joined.select("doc_id", "n_bytes", F.explode(F.array_repeat(F.expr("sum div copies"), F.col("copies").cast("int"))).alias("n_tokens"))
    return counted.unionByName(spliced)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the context window.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; default: environment variable TOKENIZER_DIR.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), default_model(tokenizer_dir))
    return counts.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
