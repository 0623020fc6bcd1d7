"""Quality rules whose limits follow each language and source.

Fixed cut-offs reject whole languages or feeds that merely look different.
Here every (language, source) group gets its own limits, read from mergeable
quantile sketches of its documents; groups too small for that borrow the
sketch merged over their language, and small languages the one merged over
everything.  Only Spark expressions touch the texts.

Odd input: a null or blank text has no words and fails; null languages and
sources form groups of their own; repeated rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm.columns import ASCII_WHITE, let, white_split_words
from tallykit.llm.storage import saved
from tallykit.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

#: Rates that have adaptive upper limits, with the least spread between a
#: group's quartiles that counts: in a group where nearly all documents agree,
#: one stray symbol is no reason to reject a text.
RATES = {"symbol_rate": 0.01, "capital_rate": 0.02, "repeat_line_rate": 0.05, "word_length": 1.0}

#: Characters added to a text's length in its symbol and capital rates, so that
#: a few capitals in a very short text do not count as shouting.
SHORT_TEXT = 50

#: A document fails beyond the upper quartile plus this many quartile distances.
FENCE = 4.0

#: Groups with fewer documents borrow the limits of their language or of all.
MIN_GROUP = 200


def _repeat_words(words: Column) -> Column:
    """Words covered by word windows that occur at least twice in the text."""
    last = F.size(words) - (WINDOW_WORDS - 1)
    windows = F.transform(
        F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, WINDOW_WORDS), " ")
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(s: Column) -> Column:
            kept = F.filter(
                s,
                lambda x, k: (x["w"] == F.get(s, k + 1)["w"]).eqNullSafe(True)
                | (x["w"] == F.get(s, k - 1)["w"]).eqNullSafe(True),
            )
            return F.sort_array(F.transform(kept, lambda x: x["i"]))

        def total(p: Column) -> Column:
            steps = F.transform(
                p, lambda x, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW_WORDS)))
            )
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(ordered, starts), total)

    counted = let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)),
    )
    return F.when(last < 2, F.lit(0)).otherwise(counted)


def text_stats(text: Column) -> Column:
    """Struct of word, symbol, capital, repeated-line and repeated-word counts of one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(ASCII_WHITE)) != "")
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    n_lines = F.size(lines)
    return let(
        white_split_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            n_lines.cast("long").alias("n_lines"),
        ),
    )


def measured(documents: DataFrame, keep: Column) -> DataFrame:
    """``keep`` as column ``row``, with lang, source, stats, rates and ``base_failed``."""
    s = F.col("stats")
    chars = s["word_chars"] + SHORT_TEXT
    return (
        documents.select(keep.alias("row"), "lang", "source", text_stats(F.col("text")).alias("stats"))
        .withColumn(
            "rates",
            F.struct(
                (s["n_symbols"] / chars).alias("symbol_rate"),
                (s["n_capitals"] / chars).alias("capital_rate"),
                (s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))).alias("repeat_line_rate"),
                (s["word_chars"] / F.greatest(s["n_words"], F.lit(1))).alias("word_length"),
            ),
        )
        .withColumn(
            "base_failed",
            (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"]),
        )
    )


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """Per (lang, source), an upper limit for every rate.

    Each group is sketched once; the sketches of a language, and of all
    languages, are merged from those, never recomputed from documents.
    """
    groups = saved(
        rows.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col("rates")[r]).alias(r) for r in RATES]),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(F.col(r)).alias(r) for r in RATES]]

    def limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        def limit(rate: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(F.col(rate), F.lit(q)) for q in (0.25, 0.75))
            return (high + FENCE * F.greatest(high - low, F.lit(RATES[rate]))).alias(rate)

        return sketches.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("n", *map(limit, RATES)).alias(name))

    own = limits(groups, ["lang", "source"], "own")
    language = limits(groups.groupBy("lang").agg(*merged), ["lang"], "language")
    overall = limits(groups.groupBy().agg(*merged).where("n is not null"), [], "overall")
    enough = lambda level: F.when(F.col(level)["n"] >= MIN_GROUP, F.col(level))
    return saved(
        own.join(language, F.col("own_lang").eqNullSafe(F.col("language_lang")), "left")
        .join(overall, F.lit(True), "left")
        .select("own_lang", "own_source", F.coalesce(enough("own"), enough("language"), F.col("overall")).alias("limits")),
        "quality-limits",
    )


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the base rules hold and no rate is beyond its group's limit."""
    same_group = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    within = reduce(
        lambda a, b: a & b,
        [F.coalesce(F.col("rates")[r] <= F.col("limits")[r], F.lit(True)) for r in RATES],
    )
    return rows.join(limits, same_group, "left").withColumn("kept", ~F.col("base_failed") & within)


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    rows = saved(measured(documents, F.struct(*[documents[c] for c in documents.columns])), "quality-documents")
    return judged(rows, adaptive_limits(rows)).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    rows = saved(measured(read_table(spark, data_dir, "documents"), F.col("doc_id")), "quality-counts")
    return judged(rows, adaptive_limits(rows)).select(
        F.col("row").alias("doc_id"),
        *[F.col("stats")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        *[F.col("rates")[r].alias(r) for r in RATES],
    )
