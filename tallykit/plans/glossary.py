"""Glossary jobs: pair English and Spanish word lists by position and compare.

Input is ``word_lists`` (glossary, lang 'en' or 'es', pos, word).  The i-th
'en' word of a glossary pairs with its i-th 'es' word, stopping at the
shorter list (``operators.indexing``: numbering is spread over many tasks,
so one huge glossary does not serialise on one task).  Words compare
exactly, and null equals null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import WORD_PATTERN, strip_ws
from tallykit.operators.indexing import dense_index
from tallykit.operators.filters import pairs_different, pairs_equal, words_non_vowel_initial, words_vowel_initial
from tallykit.operators.sets import vocabulary_union, words_of_pairs
from tallykit.plans.books import book_lines, word_counts_per_book
from tallykit.plans.sql_parts import GLOSSARY_PAIRS_CTE, strip_sql, words_sql
from tallykit.session import new_folder
from tallykit.sources.sinks import folder_exists, sink_text
from tallykit.sources.tables import read_table

# What stands between two words.
GAP_PATTERN = WORD_PATTERN.replace("[", "[^")

# Folder names of the translation report, in writing order.
PAIR_FOLDERS = ("same_words", "different_pairs", "distinct_words", "vowels", "consonants")


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word_lists table: entry_id, glossary, lang, pos, word."""
    return read_table(spark, data_dir, "word_lists")


def zip_lists(lists: DataFrame) -> DataFrame:
    """glossary, position, en_pos, es_pos, en, es: positional pairs of the two lists."""
    numbered = dense_index(
        lists.select("glossary", "lang", "pos", "word"), ["pos"], ["glossary", "lang"], "position"
    )
    en = numbered.where(F.col("lang") == "en").select(
        "glossary", "position", F.col("pos").alias("en_pos"), F.col("word").alias("en")
    )
    es = numbered.where(F.col("lang") == "es").select(
        "glossary", "position", F.col("pos").alias("es_pos"), F.col("word").alias("es")
    )
    return en.join(es, ["glossary", "position"]).select(
        "glossary", "position", "en_pos", "es_pos", "en", "es"
    )


def zip_glossary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional pairs of each glossary's English and Spanish lists, stopping at the shorter."""
    return zip_lists(word_lists(spark, data_dir))


def equal_translation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional pairs spelled the same in both languages (two nulls are equal)."""
    pairs = zip_glossary_lists(spark, data_dir)
    return pairs_equal(pairs, "en", "es").select("glossary", "position", "en", "es")


def different_translation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional pairs whose spellings differ, a pair with one null included."""
    pairs = zip_glossary_lists(spark, data_dir)
    return pairs_different(pairs, "en", "es").select("glossary", "position", "en", "es")


def differing_pair_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words on either side of an unequal pair (not a symmetric difference)."""
    return words_of_pairs(different_translation_pairs(spark, data_dir), "en", "es")


def glossary_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of all lists, paired or not; null is one word."""
    return vocabulary_union(word_lists(spark, data_dir).select("word"))


def vowel_initial_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct glossary words whose lower-cased first character is a, e, i, o or u."""
    return words_vowel_initial(glossary_vocabulary(spark, data_dir))


def non_vowel_initial_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complement of ``vowel_initial_words``: null, '' and accented vowels included."""
    return words_non_vowel_initial(glossary_vocabulary(spark, data_dir))


def translation_pair_folders(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the five translation folders and return their lines as (folder, line).

    ``same_words`` and ``different_pairs`` hold 'en::es' lines (null written
    empty); ``distinct_words`` the words of unequal pairs; ``vowels`` and
    ``consonants`` split the whole vocabulary by initial.  If any of the
    folders exists already, nothing is written.
    """
    out = output or new_folder(spark, "translation_pairs")
    if taken := [name for name in PAIR_FOLDERS if folder_exists(spark, f"{out}/{name}")]:
        raise FileExistsError(f"{out} already holds {', '.join(taken)}")
    lists = word_lists(spark, data_dir)
    pairs = zip_lists(lists)
    vocabulary = vocabulary_union(lists.select("word"))
    different = pairs_different(pairs, "en", "es")
    sink_text(pairs_equal(pairs, "en", "es"), f"{out}/same_words", "en", "es")
    sink_text(different, f"{out}/different_pairs", "en", "es")
    sink_text(words_of_pairs(different, "en", "es"), f"{out}/distinct_words", "word")
    sink_text(words_vowel_initial(vocabulary), f"{out}/vowels", "word")
    sink_text(words_non_vowel_initial(vocabulary), f"{out}/consonants", "word")
    saved = spark.read.text([f"{out}/{name}" for name in PAIR_FOLDERS])
    return saved.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("folder"),
        F.col("value").alias("line"),
    )


def dictionary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """glossary, en, es: positional pairs, stripped and lower-cased, without empty sides."""
    pairs = zip_glossary_lists(spark, data_dir)
    tidy = pairs.select("glossary", *[F.lower(strip_ws(c)).alias(c) for c in ("en", "es")])
    return tidy.where((F.col("en") != "") & (F.col("es") != ""))


def consolidated_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One translation per English word: the one most glossaries give, ties by code point."""
    votes = (
        dictionary_pairs(spark, data_dir).distinct().groupBy("en", "es").agg(F.count(F.lit(1)).alias("n_glossaries"))
    )
    best = votes.groupBy("en").agg(
        F.min(F.struct((-F.col("n_glossaries")).alias("votes"), "es")).alias("_best"),
        F.count(F.lit(1)).alias("n_translations"),
    )
    return best.select("en", "_best.es", (-F.col("_best.votes")).alias("n_glossaries"), "n_translations")


def book_glossary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: how many of its words the glossaries translate, and the missing word that is most frequent.

    Words are counted per book before they meet the glossaries, so a very
    frequent word is one row per book in the join.
    """
    known = dictionary_pairs(spark, data_dir).select(F.col("es").alias("word")).distinct().withColumn("_known", F.lit(True))
    counts = word_counts_per_book(spark, data_dir).join(known, "word", "left")
    missing = F.when(F.col("_known").isNull(), F.struct((-F.col("n")).alias("n"), "word"))
    covered = counts.groupBy("book").agg(
        F.sum("n").alias("n_words"),
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("n_covered"),
        F.min(missing).alias("_missing"),
    )
    books = book_lines(spark, data_dir).select(F.col("book").alias("_book")).distinct()
    none = F.lit(0).cast("bigint")
    return books.join(covered, F.col("_book").eqNullSafe(F.col("book")), "left").select(
        F.col("_book").alias("book"),
        F.coalesce("n_words", none).alias("n_words"),
        F.coalesce("n_covered", none).alias("n_covered"),
        (F.col("n_covered") / F.col("n_words")).alias("coverage"),
        F.col("_missing.word").alias("top_missing"),
        F.coalesce(-F.col("_missing.n"), none).alias("n_missing"),
    )


def translated_books(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every book line with its known Spanish words replaced by English ones; all else stays as it is.

    A word's translation is the one most glossaries give, ties by code point.
    Only the known words of a line travel to meet the dictionary; the line then
    puts them in place by itself.  Each book is also written as a text of its
    own, in a folder ``book=...`` whose files follow the order of its lines.
    """
    votes = dictionary_pairs(spark, data_dir).distinct().groupBy("es", "en").agg(F.count(F.lit(1)).alias("n"))
    english = votes.groupBy("es").agg(F.min(F.struct((-F.col("n")).alias("votes"), "en"))["en"].alias("en"))

    lines = book_lines(spark, data_dir)
    found = lines.select("line_id", F.explode(F.array_distinct(F.transform(_book_words("value"), F.lower))).alias("es"))
    known = found.join(english, "es").groupBy("line_id").agg(F.map_from_entries(F.collect_list(F.struct("es", "en"))).alias("_known"))

    pieces = F.regexp_extract_all("value", F.lit(f"{WORD_PATTERN}|{GAP_PATTERN}"), 0)
    translation = F.array_join(F.transform(pieces, lambda p: F.coalesce(F.col("_known")[F.lower(p)], p)), "")
    n_translated = F.size(F.filter(_book_words("value"), lambda w: F.col("_known")[F.lower(w)].isNotNull()))
    translated = lines.join(known, "line_id", "left").select(
        "line_id", "book", "line_no",
        translation.alias("english"),
        F.size(_book_words("value")).cast("bigint").alias("n_words"),
        F.when(F.col("_known").isNull(), 0).otherwise(n_translated).cast("bigint").alias("n_translated"),
    )
    table = new_folder(spark, "translated_lines")
    translated.write.parquet(table)
    translated = spark.read.schema(translated.schema).parquet(table)
    in_order = translated.repartitionByRange("book", "line_no").sortWithinPartitions("book", "line_no")
    in_order.select("book", "english").write.partitionBy("book").text(output or new_folder(spark, "translated_books"))
    return translated.select("line_id", "english", "n_words", "n_translated")


def _book_words(value: str) -> Column:
    """The words of a text as they are written."""
    return F.regexp_extract_all(value, F.lit(WORD_PATTERN), 0)


# Reference SQL (DuckDB) of the jobs above.
ZIP_GLOSSARY_LISTS_SQL = GLOSSARY_PAIRS_CTE + "SELECT * FROM pairs"
EQUAL_TRANSLATION_PAIRS_SQL = GLOSSARY_PAIRS_CTE + """
SELECT glossary, position, en, es FROM pairs WHERE en IS NOT DISTINCT FROM es
"""
DIFFERENT_TRANSLATION_PAIRS_SQL = GLOSSARY_PAIRS_CTE + """
SELECT glossary, position, en, es FROM pairs WHERE en IS DISTINCT FROM es
"""
DIFFERING_PAIR_WORDS_SQL = GLOSSARY_PAIRS_CTE + """
SELECT DISTINCT word FROM (
  SELECT en AS word FROM pairs WHERE en IS DISTINCT FROM es
  UNION ALL SELECT es FROM pairs WHERE en IS DISTINCT FROM es
)
"""
GLOSSARY_VOCABULARY_SQL = "SELECT DISTINCT word FROM word_lists"
VOWEL_INITIAL_WORDS_SQL = """
SELECT DISTINCT word FROM word_lists WHERE lower(substr(word, 1, 1)) IN ('a', 'e', 'i', 'o', 'u')
"""
NON_VOWEL_INITIAL_WORDS_SQL = """
SELECT DISTINCT word FROM word_lists
WHERE coalesce(lower(substr(word, 1, 1)) IN ('a', 'e', 'i', 'o', 'u'), false) = false
"""
TRANSLATION_PAIR_FOLDERS_SQL = GLOSSARY_PAIRS_CTE + """
SELECT 'same_words' AS folder, coalesce(en, '') || '::' || coalesce(es, '') AS line
FROM pairs WHERE en IS NOT DISTINCT FROM es
UNION ALL
SELECT 'different_pairs', coalesce(en, '') || '::' || coalesce(es, '') FROM pairs WHERE en IS DISTINCT FROM es
UNION ALL
SELECT 'distinct_words', coalesce(word, '') FROM (
  SELECT DISTINCT word FROM (
    SELECT en AS word FROM pairs WHERE en IS DISTINCT FROM es
    UNION ALL SELECT es FROM pairs WHERE en IS DISTINCT FROM es))
UNION ALL
SELECT CASE WHEN coalesce(lower(substr(word, 1, 1)) IN ('a', 'e', 'i', 'o', 'u'), false)
            THEN 'vowels' ELSE 'consonants' END, coalesce(word, '')
FROM (SELECT DISTINCT word FROM word_lists)
"""
_DICTIONARY = GLOSSARY_PAIRS_CTE.rstrip() + f""", tidy AS (
  SELECT glossary, lower({strip_sql('en')}) AS en, lower({strip_sql('es')}) AS es FROM pairs
), dictionary_pairs AS (
  SELECT * FROM tidy WHERE en <> '' AND es <> ''
)"""
CONSOLIDATED_DICTIONARY_SQL = _DICTIONARY + """
SELECT en, es, n_glossaries, count(*) OVER (PARTITION BY en) AS n_translations
FROM (SELECT en, es, count(DISTINCT glossary) AS n_glossaries FROM dictionary_pairs GROUP BY en, es)
QUALIFY row_number() OVER (PARTITION BY en ORDER BY n_glossaries DESC, es) = 1
"""
BOOK_GLOSSARY_COVERAGE_SQL = _DICTIONARY + f""", counts AS (
  SELECT book, word, count(*) AS n, word IN (SELECT es FROM dictionary_pairs) AS known
  FROM (SELECT book, unnest({words_sql('value')}) AS word FROM book_lines) GROUP BY book, word
), missing AS (
  SELECT book, word, n FROM counts WHERE NOT known
  QUALIFY row_number() OVER (PARTITION BY book ORDER BY n DESC, word) = 1
), totals AS (
  SELECT book, sum(n) AS n_words, coalesce(sum(n) FILTER (WHERE known), 0) AS n_covered FROM counts GROUP BY book
)
SELECT b.book, coalesce(n_words, 0)::BIGINT AS n_words, coalesce(n_covered, 0)::BIGINT AS n_covered,
       n_covered / n_words AS coverage, m.word AS top_missing, coalesce(m.n, 0)::BIGINT AS n_missing
FROM (SELECT DISTINCT book FROM book_lines) b
LEFT JOIN totals t ON t.book IS NOT DISTINCT FROM b.book
LEFT JOIN missing m ON m.book IS NOT DISTINCT FROM b.book
"""
TRANSLATED_BOOKS_SQL = _DICTIONARY + f""", english AS (
  SELECT es, en FROM (SELECT es, en, count(DISTINCT glossary) AS n FROM dictionary_pairs GROUP BY es, en)
  QUALIFY row_number() OVER (PARTITION BY es ORDER BY n DESC, en) = 1
), pieces AS (
  SELECT line_id, unnest(regexp_extract_all(value, '{WORD_PATTERN}|{GAP_PATTERN}')) AS piece,
         generate_subscripts(regexp_extract_all(value, '{WORD_PATTERN}|{GAP_PATTERN}'), 1) AS pos
  FROM book_lines
), lines AS (
  SELECT line_id, string_agg(coalesce(en, piece), '' ORDER BY pos) AS english,
         count(*) FILTER (WHERE regexp_full_match(piece, '{WORD_PATTERN}')) AS n_words, count(en) AS n_translated
  FROM pieces LEFT JOIN english ON es = lower(piece) GROUP BY line_id
)
SELECT line_id, coalesce(english, '') AS english, coalesce(n_words, 0) AS n_words, coalesce(n_translated, 0) AS n_translated
FROM book_lines LEFT JOIN lines USING (line_id)
"""
