"""Word-frequency jobs over book text.

Input is ``book_lines`` (one row per line of a book).  Words are the
maximal runs of Unicode letters, numbers and '_' of the lower-cased line
(``functions.text.words``), computed JVM-side with a regex; counting uses
partial aggregation, so the very frequent words are pre-counted in every
task and never pile up in one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import WORD_PATTERN, is_blank, words
from tallykit.operators.filters import drop_blank_lines, word_lookup
from tallykit.operators.indexing import running_sum
from tallykit.operators.ranking import top_k_per_group
from tallykit.plans.sql_parts import BOOK_WORDS_CTE, words_sql
from tallykit.session import new_folder
from tallykit.sources.sinks import sink_text
from tallykit.sources.tables import read_table
from tallykit.sources.text import scan_text_lines


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book_lines table: line_id, book, line_no, value."""
    return read_table(spark, data_dir, "book_lines")


def word_occurrences(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(words(F.col("value"))).alias("word"))


def word_totals(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every word over all lines."""
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def tokenize_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, pos (0-based within the line), word."""
    lines = book_lines(spark, data_dir)
    return lines.select(
        "line_id", F.posexplode(words(F.col("value"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def nonblank_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with some character that is not Unicode white space, unchanged."""
    return drop_blank_lines(book_lines(spark, data_dir)).select("line_id", "book", "line_no", "value")


def word_counts_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in every book (book, word, n)."""
    return (
        word_occurrences(book_lines(spark, data_dir), "book")
        .groupBy("book", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def book_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: lines, non-blank lines, word occurrences and distinct words."""
    lines = book_lines(spark, data_dir)
    line_stats = lines.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~is_blank(F.col("value"))).cast("bigint").alias("n_nonblank"),
    )
    # one tokenization pass gives both the occurrences and the distinct words
    per_word = word_occurrences(lines, "book").groupBy("book", "word").agg(F.count(F.lit(1)).alias("n"))
    word_stats = per_word.groupBy("book").agg(
        F.sum("n").cast("bigint").alias("n_words"), F.count(F.lit(1)).alias("n_distinct")
    )
    return line_stats.join(word_stats, "book", "left").select(
        "book", "n_lines", "n_nonblank",
        F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def word_book_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: number of books it occurs in and total occurrences."""
    per_book = word_counts_per_book(spark, data_dir)
    return per_book.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_books"), F.sum("n").cast("bigint").alias("n")
    )


def top_words_per_book(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each book (ties by word, code-point order)."""
    ranked = top_k_per_group(
        word_counts_per_book(spark, data_dir), ["book"], [F.desc("n"), F.asc("word")], k
    )
    return ranked.select("book", "rank", "word", "n")


def word_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book and word: the line number where the word first occurs, and its occurrences.

    One aggregation keyed by (book, word), partially reduced in every task.
    """
    occ = word_occurrences(book_lines(spark, data_dir), "book", "line_no")
    return occ.groupBy("book", "word").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n")
    )


def vocabulary_growth_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book and line: words first seen on that line, and distinct words seen so far.

    New words per line come from each word's first line; the running total
    uses a range-partitioned running sum, so a very long book is not summed
    by a single task.
    """
    first = word_first_lines(spark, data_dir)
    new = first.groupBy("book", F.col("first_line_no").alias("line_no")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    lines = book_lines(spark, data_dir).select("book", "line_no")
    per_line = lines.join(new, ["book", "line_no"], "left").select(
        "book", "line_no", F.coalesce(F.col("new_words"), F.lit(0)).cast("bigint").alias("new_words")
    )
    return running_sum(per_line, "new_words", ["line_no"], ["book"], "distinct_words").select(
        "book", "line_no", "new_words", F.col("distinct_words").cast("bigint").alias("distinct_words")
    )


def _saved_ranking(lines: DataFrame, output: str, *columns: str) -> DataFrame:
    """The words of ``lines`` by falling frequency, saved as text with ``columns`` in this order, and read back.

    Part files follow the range-partitioned sort, so the text is in rank
    order; the write refuses an existing folder.
    """
    order = [F.desc("n"), F.asc("word")]
    sink_text(word_totals(lines).orderBy(*order), output, *columns, sep="\t")
    saved = lines.sparkSession.read.text(output).select(F.split(F.col("value"), "\t", 2).alias("_p"))
    word, n = (F.get(F.col("_p"), columns.index(c)) for c in ("word", "n"))
    return saved.select(word.alias("word"), n.cast("bigint").alias("n")).orderBy(*order)


def book_word_ranking(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole vocabulary ranked by frequency, saved as text lines ``n<TAB>word``.

    The returned DataFrame reads the saved ranking back, ordered by n
    descending, then word.
    """
    return _saved_ranking(book_lines(spark, data_dir), output or new_folder(spark, "book_word_ranking"), "n", "word")


def book_ranking_from_text(
    spark: SparkSession, text_path: str, word: str = "dios", output: str | None = None
) -> DataFrame:
    """Vocabulary of text files ranked by frequency, saved as lines ``word<TAB>n``; prints how often ``word`` occurs.

    ``text_path`` is a UTF-8 text file or a folder of them.
    """
    ranking = _saved_ranking(
        scan_text_lines(spark, text_path), output or new_folder(spark, "book_ranking"), "word", "n"
    )
    found = ranking.where(F.col("word") == F.lower(F.lit(word))).first()
    print(f"{word}: {found['n'] if found else 0}")
    return ranking


def book_word_lookup(spark: SparkSession, data_dir: str, word: str = "dios") -> DataFrame:
    """Occurrences of one word (lower-cased, accents kept) over all books; 0 when absent.

    Counts matches inside each line's word array, so nothing is exploded or shuffled.
    """
    return word_lookup(book_lines(spark, data_dir), word)


def frequent_book_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with their counts.

    Counts are exact (partial aggregation keeps this as cheap as a sketch),
    so the list has no false positives or misses; the total is a scalar
    subquery over the same counts, compared in exact integer arithmetic.
    """
    ratio = Fraction(str(share)).limit_denominator(10**6)
    totals = word_totals(book_lines(spark, data_dir))
    grand = totals.select(F.sum("n")).scalar()
    keep = F.col("n") * F.lit(ratio.denominator) >= grand * F.lit(ratio.numerator)
    return totals.where(keep).select(
        "word", F.col("n").cast("double").alias("n_est")
    )


def approx_distinct_book_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative error ``rsd``)."""
    occ = word_occurrences(book_lines(spark, data_dir))
    return occ.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct"))


def characteristic_words_per_book(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart: frequent in it, found in few books.

    The score is a word's occurrences in the book times the logarithm of all
    books over those with the word.
    """
    with_words = book_lines(spark, data_dir).where(F.col("value").rlike(WORD_PATTERN))
    n_all = with_words.select("book").distinct().agg(F.count(F.lit(1))).scalar()
    counts = word_counts_per_book(spark, data_dir)
    n_books = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    scored = counts.join(n_books, "word").withColumn("score", F.round(F.col("n") * F.ln(n_all / F.col("n_books")), 6))
    ranked = top_k_per_group(scored, ["book"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("book", "rank", "word", "n", "n_books", "score")


def book_collocations(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """Neighbouring words of a line, and how much more often they meet than chance would have it.

    ``lift`` is the pair's occurrences times all pairs, over the pairs that begin
    with ``first`` times those that end with ``second``.  Pairs are counted once per
    task before they move, and the totals come from those counts.
    """
    of_line = book_lines(spark, data_dir).select(words(F.col("value")).alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(
        F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second")
    )
    pairs = of_line.select(F.inline(neighbours)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("n_first"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("n_second"))
    n_pairs = firsts.select(F.sum("n_first").cast("double")).scalar()
    often = pairs.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second")
    lift = F.col("n") * n_pairs / (F.col("n_first").cast("double") * F.col("n_second"))
    return often.select("first", "second", "n", lift.alias("lift"))


def book_search_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """For every word, the books and lines where it stands, written as a table sorted by word.

    Words are counted per line before they move.  The table is dealt out by
    ranges of words, so the statistics in its files tell a lookup which small
    part to read (see ``lines_with_word``).
    """
    out = output or new_folder(spark, "book_index")
    per_line = word_occurrences(book_lines(spark, data_dir), "book", "line_no").groupBy("word", "book", "line_no")
    index = (
        per_line.agg(F.count(F.lit(1)).alias("n"))
        .groupBy("word", "book")
        .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    )
    index.repartitionByRange("word", "book").sortWithinPartitions("word", "book").write.parquet(out)
    return spark.read.schema(index.schema).parquet(out)


def lines_with_word(index: DataFrame, word: str) -> DataFrame:
    """The rows of a search index for one word, in any case."""
    return index.where(F.col("word") == F.lower(F.lit(word)))


# Reference SQL (DuckDB) of the jobs above.  DuckDB lower-cases a final
# capital sigma as 'σ'; the replace below applies the contextual rule first.
_FINAL_SIGMA_FIX = "regexp_replace(value, '(\\p{L})Σ([^\\p{L}]|$)', '\\1ς\\2', 'g')"
_BOOK_WORDS = BOOK_WORDS_CTE.replace(words_sql("value"), words_sql(_FINAL_SIGMA_FIX))

WORD_COUNTS_PER_BOOK_SQL = _BOOK_WORDS + """
SELECT book, word, count(*)::BIGINT AS n FROM book_words GROUP BY book, word
"""

BOOK_WORD_RANKING_SQL = _BOOK_WORDS + """
SELECT word, n FROM word_totals
"""

WORD_BOOK_FREQUENCY_SQL = _BOOK_WORDS + """
SELECT word, count(DISTINCT book)::BIGINT AS n_books, count(*)::BIGINT AS n
FROM book_words GROUP BY word
"""

TOP_WORDS_PER_BOOK_SQL = _BOOK_WORDS + """
SELECT book, rank::INTEGER AS rank, word, n FROM (
  SELECT book, word, n, row_number() OVER (PARTITION BY book ORDER BY n DESC, word) AS rank
  FROM (SELECT book, word, count(*)::BIGINT AS n FROM book_words GROUP BY book, word)
) WHERE rank <= 10
"""

BOOK_WORD_LOOKUP_SQL = _BOOK_WORDS + """
SELECT 'dios' AS word, (SELECT count(*) FROM book_words WHERE word = 'dios')::BIGINT AS n
"""

FREQUENT_BOOK_WORDS_SQL = _BOOK_WORDS + """
SELECT word, n::DOUBLE AS n_est FROM word_totals
WHERE n * 1000 >= (SELECT sum(n) FROM word_totals)
"""

TOKENIZE_BOOK_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, {words_sql(_FINAL_SIGMA_FIX)} AS w FROM book_lines)
"""

NONBLANK_BOOK_LINES_SQL = """
SELECT line_id, book, line_no, value FROM book_lines
WHERE regexp_replace(value, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g') <> ''
"""

BOOK_WORD_TOTALS_SQL = _BOOK_WORDS + f"""
SELECT l.book, l.n_lines, l.n_nonblank, l.n_words, coalesce(d.n_distinct, 0)::BIGINT AS n_distinct
FROM (
  SELECT book, count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE {NONBLANK_BOOK_LINES_SQL.split('WHERE', 1)[1].strip()})::BIGINT AS n_nonblank,
         sum(len({words_sql(_FINAL_SIGMA_FIX)}))::BIGINT AS n_words
  FROM book_lines GROUP BY book
) l LEFT JOIN (
  SELECT book, count(DISTINCT word)::BIGINT AS n_distinct FROM book_words GROUP BY book
) d ON l.book = d.book
"""

WORD_FIRST_LINES_SQL = f"""
SELECT book, word, min(line_no) AS first_line_no, count(*)::BIGINT AS n
FROM (SELECT book, line_no, unnest({words_sql(_FINAL_SIGMA_FIX)}) AS word FROM book_lines)
GROUP BY book, word
"""

VOCABULARY_GROWTH_PER_BOOK_SQL = f"""
WITH first_lines AS (
  SELECT book, word, min(line_no) AS line_no
  FROM (SELECT book, line_no, unnest({words_sql(_FINAL_SIGMA_FIX)}) AS word FROM book_lines)
  GROUP BY book, word
), per_line AS (
  SELECT l.book, l.line_no, coalesce(n.new_words, 0)::BIGINT AS new_words
  FROM book_lines l
  LEFT JOIN (SELECT book, line_no, count(*) AS new_words FROM first_lines GROUP BY book, line_no) n
    ON l.book = n.book AND l.line_no = n.line_no
)
SELECT book, line_no, new_words,
       sum(new_words) OVER (PARTITION BY book ORDER BY line_no)::BIGINT AS distinct_words
FROM per_line
"""
CHARACTERISTIC_WORDS_PER_BOOK_SQL = BOOK_WORDS_CTE.rstrip() + """, counts AS (
  SELECT book, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_books FROM book_words GROUP BY book, word
), scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT book) FROM book_words) / n_books), 6) AS score FROM counts
)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY score DESC, word)::INTEGER AS rank, word, n, n_books, score
FROM scored QUALIFY rank <= 10
"""

BOOK_COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT {words_sql(_FINAL_SIGMA_FIX)} AS w FROM book_lines), pairs AS (
  SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM lines WHERE len(w) > 1
), counts AS (
  SELECT first, second, count(*)::BIGINT AS n FROM pairs GROUP BY first, second
)
SELECT first, second, n, n * (SELECT sum(n) FROM counts)::DOUBLE / (
  (SUM(n) OVER (PARTITION BY first))::DOUBLE * (SUM(n) OVER (PARTITION BY second))) AS lift
FROM counts QUALIFY n >= 5
"""
BOOK_SEARCH_INDEX_SQL = _BOOK_WORDS + """
SELECT w.word, w.book, count(*) AS n, list_sort(list(DISTINCT l.line_no)) AS line_nos
FROM book_words w JOIN book_lines l USING (line_id) GROUP BY w.word, w.book
"""
