"""DuckDB spellings of the parsing rules, shared by the reference SQL of the jobs.

The reference SQL states what a job returns in a second engine; tests run it
over the same tables and compare.  These fragments mirror the Spark column
expressions in ``tallykit.functions``.
"""

from tallykit.functions.numbers import DECIMAL_LITERAL, INTEGER_LITERAL
from tallykit.functions.text import WHITESPACE_CLASS, WORD_PATTERN


def strip_sql(expr: str) -> str:
    """SQL that strips Unicode white space at both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def int_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """SQL for an integer literal of ``expr`` (already stripped), else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_LITERAL[1:-1]}') THEN TRY_CAST({expr} AS {sql_type}) END"


def decimal_sql(expr: str) -> str:
    """SQL for a decimal number of ``expr`` (already stripped), else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_LITERAL[1:-1]}') THEN TRY_CAST({expr} AS DOUBLE) END"


def words_sql(expr: str) -> str:
    """SQL for the lower-cased words of ``expr``."""
    return f"regexp_extract_all(lower({expr}), '{WORD_PATTERN}')"


# Rating lines parsed and checked: n_fields, typed fields, blank flag, reason.
RATING_CHECKED_CTE = f"""
WITH rating_raw AS (
  SELECT line_id, file, line_no, value, string_split(value, '::') AS parts
  FROM rating_lines
), rating_trimmed AS (
  SELECT *, len(parts) AS n_fields,
         {strip_sql('parts[1]')} AS f1, {strip_sql('parts[2]')} AS f2,
         {strip_sql('parts[3]')} AS f3, {strip_sql('parts[4]')} AS f4
  FROM rating_raw
), rating_parsed AS (
  SELECT line_id, file, line_no, value, n_fields,
         {int_sql('f1')} AS user_id, {int_sql('f2')} AS movie_id,
         {decimal_sql('f3')} AS rating, {int_sql('f4', 'BIGINT')} AS ts_seconds,
         {strip_sql('value')} = '' AS blank
  FROM rating_trimmed
), rating_checked AS (
  SELECT *, CASE
      WHEN n_fields < 4 THEN 'fields'
      WHEN user_id IS NULL THEN 'user_id'
      WHEN movie_id IS NULL THEN 'movie_id'
      WHEN rating IS NULL THEN 'rating'
      WHEN ts_seconds IS NULL THEN 'ts'
      WHEN NOT (rating >= 0.5 AND rating <= 5 AND floor(rating * 2) = rating * 2) THEN 'range'
    END AS reason
  FROM rating_parsed
), valid_ratings AS (
  SELECT line_id, file, line_no, user_id, movie_id, rating, ts_seconds,
         make_timestamp(ts_seconds * 1000000) AS ts
  FROM rating_checked WHERE reason IS NULL
)
"""

# Catalogue lines with their quoted fields and named columns.
CATALOGUE_PARSED_CTE = f"""
catalogue_fields AS (
  SELECT line_id, value, regexp_extract_all(value, '"([^"]*)"', 1) AS fields
  FROM catalogue_lines
), catalogue AS (
  SELECT line_id, fields, CAST(len(fields) AS INTEGER) AS n_fields,
         {int_sql(strip_sql('fields[1]'))} AS id,
         fields[2] AS title, fields[3] AS director, fields[4] AS duration,
         fields[14] AS genres
  FROM catalogue_fields
), genre_items AS (
  SELECT line_id, id, CAST(g.pos - 1 AS INTEGER) AS pos, {strip_sql('g.item')} AS genre
  FROM catalogue,
       LATERAL (SELECT unnest(string_split(genres, ',')) AS item,
                       generate_subscripts(string_split(genres, ','), 1) AS pos) g
  WHERE n_fields >= 14
), film_genres AS (
  SELECT DISTINCT id, genre FROM genre_items WHERE id IS NOT NULL AND genre <> ''
)
"""

# Mark lines checked: blank lines dropped, student, score and reason added.
MARK_CHECKED_CTE = f"""
WITH mark_split AS (
  SELECT *, string_split(value, ',') AS parts FROM mark_lines
  WHERE {strip_sql('value')} <> ''
), mark_checked AS (
  SELECT line_id, subject, file, line_no, value,
         {strip_sql('parts[1]')} AS student,
         {decimal_sql(strip_sql('parts[2]'))} AS score,
         CASE WHEN len(parts) < 2 THEN 'fields'
              WHEN {decimal_sql(strip_sql('parts[2]'))} IS NULL THEN 'mark' END AS reason
  FROM mark_split
), marks AS (
  SELECT line_id, subject, file, line_no, student, score FROM mark_checked WHERE reason IS NULL
)
"""

# Book words: one row per word occurrence with its book and line.
BOOK_WORDS_CTE = f"""
WITH book_words AS (
  SELECT line_id, book, unnest({words_sql('value')}) AS word FROM book_lines
), word_totals AS (
  SELECT word, count(*)::BIGINT AS n FROM book_words GROUP BY word
)
"""

# Names: one row per comma-separated item, stripped, with its list and position.
NAME_ITEMS_CTE = f"""
WITH name_items AS (
  SELECT list_id, CAST(g.pos - 1 AS INTEGER) AS pos, {strip_sql('g.item')} AS name
  FROM name_lists,
       LATERAL (SELECT unnest(string_split(value, ',')) AS item,
                       generate_subscripts(string_split(value, ','), 1) AS pos) g
)
"""

# Glossary pairs: i-th 'en' word with the i-th 'es' word per glossary.
GLOSSARY_PAIRS_CTE = """
WITH numbered AS (
  SELECT glossary, lang, pos, word,
         row_number() OVER (PARTITION BY glossary, lang ORDER BY pos) - 1 AS position
  FROM word_lists
), pairs AS (
  SELECT e.glossary, e.position::BIGINT AS position, e.pos AS en_pos, s.pos AS es_pos,
         e.word AS en, s.word AS es
  FROM numbered e JOIN numbered s
    ON e.glossary = s.glossary AND e.position = s.position
  WHERE e.lang = 'en' AND s.lang = 'es'
)
"""

# Weather: the latest delivered row per station and day.
LATEST_WEATHER_CTE = """
WITH latest_weather AS (
  SELECT * FROM weather_daily
  QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY loaded_at DESC) = 1
)
"""


def band_sql(expr: str) -> str:
    """SQL of the temperature band of ``expr`` (NaN is hot, NULL is mild)."""
    return (
        f"CASE WHEN isnan({expr}) OR {expr} > 30 THEN 'Caluroso' "
        f"WHEN {expr} < 15 THEN 'Frio' ELSE 'Templado' END"
    )
