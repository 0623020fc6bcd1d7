"""Phrases whose words stand together more often than chance would have it.

Every word of a text begins a suffix, cut off after five words, at the end of
its piece of text, or before two words that stand together too rarely to be part
of any counted phrase.  The suffixes form a tree whose leaves carry totals; a phrase's count is the sum of
the leaves below it.  The tree is partitioned by word prefixes: a prefix with
more suffixes than one task should hold is lengthened by a word, again and
again, and what is left are subtrees that are built apart from each other, each
by one pass over its sorted suffixes.

Odd input: a null or empty text has no words; a null language is ``und``;
repeated rows count as often as they stand there; one endless text or word is
handled like any other; an empty table gives no phrases.  Phrases of equal rank
are ordered by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.storage import saved
from tallykit.sources.tables import read_table

#: Words of the longest phrase, and how often a phrase must occur to count.
MOST_WORDS, LEAST_COUNT = 5, 100

#: Phrases reported per language.
TOP = 2000

#: Suffixes under one prefix that a task sorts together; prefixes with more are lengthened.
PREFIX_BUDGET = 500_000

#: Words that a task counts together before it passes the counts on.
_SLICE_WORDS = 3_000_000

#: Bits of a sieve that tells frequent words or pairs: 8 MB, whatever the input's size.
_SIEVE_BITS = 26

#: Stands for the end of a piece, and is no byte of UTF-8.
_END = b"\xff"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BYTES = bytes.maketrans(
    b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b" abcdefghijklmnopqrstuvwxyz" + _END * len(_BREAKS)
)


def tokens(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with ``_END`` between its pieces."""
    return text.translate(_BYTES).replace(_END, b" \xff ").split(b" ")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(lang, words, ids): many texts of a language as places in a list of their words, ``_END`` being 0."""
    known: dict[str, dict[bytes, int]] = {}
    found: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def passed_on(lang: str) -> tuple[str, list[bytes], np.ndarray]:
        sizes[lang] = 0
        return lang, list(known.pop(lang)), np.concatenate(found.pop(lang))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            words, ids = known.setdefault(lang, {_END: 0}), found.setdefault(lang, [])
            of_text = [w for w in tokens(text.as_py()) if w]
            of_text.append(_END)
            for word in set(of_text).difference(words):
                words[word] = len(words)
            ids.append(np.fromiter(map(words.__getitem__, of_text), np.int64, len(of_text)))
            sizes[lang] = sizes.get(lang, 0) + len(of_text)
            if sizes[lang] > _SLICE_WORDS:
                yield passed_on(lang)
    for lang in list(known):
        yield passed_on(lang)


def _rows(lang: str, items: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(items), pa.string()), pa.array(items, pa.binary()).cast(pa.string()), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "item", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, item, n): how often every word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _slices(batches):
            yield _rows(lang, words[1:], np.bincount(ids, minlength=len(words))[1:])

    partial = texts.mapInArrow(count, "lang string, item string, n long")
    return partial.groupBy("lang", "item").agg(F.sum("n").alias("n"))


def _sieve(names: DataFrame) -> Broadcast:
    """A bit for every name (long) in the only column, found by its lowest bits; others share bits by chance."""
    slot = F.col(names.columns[0]).bitwiseAND(F.lit((1 << _SIEVE_BITS) - 1))
    parts = names.groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(0x7FFF))).alias("bits")
    )
    bits = np.zeros((1 << _SIEVE_BITS - 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():  # at most 2,048 rows of 4 KB
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return names.sparkSession.sparkContext.broadcast(bits.ravel())


def _sifted(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of the names may have a bit in the sieve."""
    slots = (names & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def _word_names(lang: str, words: list[bytes]) -> np.ndarray:
    """The names that Spark's xxhash64(lang, word) gives."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _pair_names(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A name for every two neighbouring words."""
    mixed = names[ids[:-1]] * np.uint64(0x9E3779B97F4A7C15) + names[ids[1:]]
    return mixed ^ mixed >> np.uint64(32)


def frequent_pairs(texts: DataFrame, frequent: DataFrame, least: int) -> DataFrame:
    """(name): names of neighbouring words that occur ``least`` times or more; others may share a name by chance."""
    sieve = _sieve(frequent.select(F.xxhash64("lang", "item").alias("name")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _slices(batches):
            names = _word_names(lang, words)
            often = _sifted(sieve.value, names)
            often[0] = False
            pairs, counts = np.unique(_pair_names(names, ids)[often[ids[:-1]] & often[ids[1:]]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["name", "n"])

    return texts.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("name")


def suffixes(texts: DataFrame, pairs: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(lang, item, n): suffixes of two words or more, every word followed by a line feed.

    They end where a pair of words begins that is surely not in ``pairs``.  A
    suffix has a row from every slice of texts that holds it.
    """
    sieve = _sieve(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _slices(batches):
            goes_on = _sifted(sieve.value, _pair_names(_word_names(lang, words), ids)) & (ids[:-1] > 0) & (ids[1:] > 0)
            goes_on = np.append(goes_on, np.zeros(most_words, bool))
            at = np.flatnonzero(goes_on)
            longer, suffix = np.ones(len(at), bool), ids[at]
            sizes = np.ones(len(at), np.int64)
            for k in range(1, most_words):  # number the suffixes of k words, then lengthen them
                longer &= goes_on[at + k - 1]
                sizes += longer
                following = np.where(longer, ids[np.minimum(at + k, len(ids) - 1)], 0)
                suffix = np.unique(suffix * len(words) + following, return_inverse=True)[1]
            _, first, counts = np.unique(suffix, return_index=True, return_counts=True)
            spans = zip(at[first].tolist(), sizes[first].tolist())
            items = [b"".join([words[w] + b"\n" for w in ids[i : i + size].tolist()]) for i, size in spans]
            yield _rows(lang, items, counts)

    return texts.mapInArrow(count, "lang string, item string, n long")


def _first_words(column: str, n: int) -> Column:
    """The first n words of a suffix, or the whole with its last line feed if it has no more."""
    return F.substring_index(column, "\n", n)


def crowded_prefixes(found: DataFrame, budget: int, most_words: int = MOST_WORDS) -> list[DataFrame]:
    """For 1, 2, ... words: the prefixes (lang, prefix, n) that more than ``budget`` suffixes begin with.

    ``n`` is what those suffixes add up to.  A prefix can only be crowded if the
    one before it is, so the list ends where no prefix is left.
    """
    levels: list[DataFrame] = []
    for size in range(1, most_words):
        grown = found.withColumn("prefix", _first_words("item", size)).filter(~F.endswith("prefix", F.lit("\n")))
        totals = grown.groupBy("lang", "prefix").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
        level = saved(totals.filter(F.col("rows") > budget).drop("rows"), "crowded-prefixes")
        if level.isEmpty():
            break
        levels.append(level)
        found = grown.join(level, ["lang", "prefix"], "left_semi").drop("prefix")
    return levels


def _subtree_counts(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over sorted suffixes (lang, item, n, root_words) that counts every prefix from its root down."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_lang, path, totals, root = None, [], [], 0
        rows: list[tuple[str, str, int, int]] = []

        def close(size: int) -> None:
            """Leave all nodes below the first ``size`` words of the path."""
            while len(path) > size:
                total = totals.pop()
                if total >= least and len(path) >= max(root, 2):
                    rows.append((open_lang, " ".join(path), len(path), total))
                path.pop()
                if totals:
                    totals[-1] += total

        def passed_on() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 4
            kinds = pa.string(), pa.string(), pa.int32(), pa.int64()
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "words", "n"])

        for batch in batches:
            for lang, item, n, root_words in zip(*(c.to_pylist() for c in batch.columns)):
                words = item.split("\n")
                words.pop()
                shared = 0
                if lang == open_lang:
                    for a, b in zip(path, words):
                        if a != b:
                            break
                        shared += 1
                close(shared)
                open_lang, root = lang, root_words
                path += words[shared:]
                totals += [0] * (len(words) - shared)
                totals[-1] += n
            yield passed_on()
        close(0)
        yield passed_on()

    return count


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, budget: int = PREFIX_BUDGET) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, n) that occur ``least`` times or more, and the words (lang, n) of every language."""
    words = saved(word_counts(texts), "word-counts")
    frequent = words.filter(F.col("n") >= least)
    found = saved(suffixes(texts, frequent_pairs(texts, frequent, least)), "suffixes")
    levels = crowded_prefixes(found, budget)

    rooted = found.withColumn("root_words", F.lit(1))
    for size, level in enumerate(levels, 1):
        key = level.select("lang", "prefix", F.lit(1).alias("more"))
        rooted = rooted.withColumn("prefix", _first_words("item", size)).join(key, ["lang", "prefix"], "left")
        rooted = rooted.withColumn("root_words", F.col("root_words") + F.coalesce("more", F.lit(0))).drop("more", "prefix")
    rooted = rooted.withColumn("root", F.expr("substring_index(item, '\n', root_words)")).filter(
        ~F.endswith("root", F.lit("\n"))
    )
    groups = 1 + found.count() // budget
    sorted_suffixes = rooted.repartition(groups, "lang", "root").sortWithinPartitions("lang", "item")
    below = sorted_suffixes.select("lang", "item", "n", "root_words").mapInArrow(
        _subtree_counts(least), "lang string, phrase string, words int, n long"
    )

    phrases = frequent.select("lang", F.col("item").alias("phrase"), F.lit(1).alias("words"), "n").unionByName(below)
    for size, level in enumerate(levels[1:], 2):
        above = level.filter(F.col("n") >= least)
        phrases = phrases.unionByName(
            above.select("lang", F.translate("prefix", "\n", " ").alias("phrase"), F.lit(size).alias("words"), "n")
        )
    return saved(phrases, "phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP, budget: int = PREFIX_BUDGET) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of every language.

    A phrase that occurs ``a`` times is cut in two at its weakest point, whose
    parts occur ``l`` and ``r`` times among ``n`` words; its score is 1000 a n / (l r),
    rounded down.  Phrases that only ever occur inside a longer one are left out.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, sizes = phrase_counts(texts, least, budget)
    candidates = phrases.filter("words > 1").withColumnRenamed("n", "a")

    # A phrase inside a longer one that is as frequent is also inside one of one word more.
    inner = candidates.filter("words > 2").select(
        "lang", F.col("a"), F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase")
    )
    own = candidates.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")

    part = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (
        own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
        .join(part.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
        .join(part.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
        .join(sizes, "lang")
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(19, 0)) * n) div (cast(l AS decimal(19, 0)) * r)"))
    )
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
