"""Film catalogue jobs, alone and joined with ratings.

Input is ``catalogue_lines`` (one row per catalogue line of 14 quoted
fields) and, for the joined jobs, ``rating_lines``.  Ratings are first
reduced to one row per movie (sum and count, partially aggregated), so the
joins with the catalogue involve one row per film, never one per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.numbers import parse_int32
from tallykit.functions.text import is_blank, split_items, strip_ws, vowel_count
from tallykit.operators.filters import filter_min_vowels
from tallykit.operators.ranking import top_k_per_group
from tallykit.plans.ratings import movie_means, rating_lines, valid_rating_rows
from tallykit.plans.sql_parts import CATALOGUE_PARSED_CTE, RATING_CHECKED_CTE, int_sql, strip_sql
from tallykit.session import new_folder
from tallykit.sources.catalogue import CATALOGUE_FIELDS, film_genres, genre_items, parse_catalogue
from tallykit.sources.parsing import parse_once
from tallykit.sources.tables import read_table


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalogue: line_id, fields, n_fields, id, title, director, duration, genres."""
    return parse_catalogue(read_table(spark, data_dir, "catalogue_lines"))


def parse_catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue line with its quoted fields, their count and the named leading fields."""
    c = catalogue(spark, data_dir)
    return c.select(
        "line_id", F.col("n_fields").cast("int").alias("n_fields"), "fields", "id",
        "title", "director", "duration", "genres",
    )


def title_vowel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vowels (a e i o u and their acute forms) in every title, lines with a title only."""
    c = catalogue(spark, data_dir).where(F.col("n_fields") >= 2)
    return c.select("line_id", "title", vowel_count(F.col("title")).cast("int").alias("n_vowels"))


def titles_with_four_vowels(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Lines whose title has at least ``n`` counted vowels; the title as written."""
    c = catalogue(spark, data_dir).where(F.col("n_fields") >= 2)
    return filter_min_vowels(c, "title", n).select("line_id", "title")


def catalogue_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre item of each line with 14+ fields, empty items kept."""
    rows = genre_items(catalogue(spark, data_dir))
    return rows.select("line_id", "id", F.col("pos").cast("int").alias("pos"), "genre")


def films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film ids listed under each genre (repeated lines count once)."""
    return film_genres(catalogue(spark, data_dir)).groupBy("genre").agg(
        F.count_distinct("id").alias("n_films")
    )


def _movie_rating_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rating_rows(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: valid rating lines of its films and their mean."""
    films = film_genres(catalogue(spark, data_dir))
    sums = _movie_rating_sums(spark, data_dir)
    joined = sums.join(films, sums["movie_id"] == films["id"])
    return joined.groupBy("genre").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


def top_rated_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per genre, its ``k`` best films by mean valid rating, then more ratings, then id."""
    films = film_genres(catalogue(spark, data_dir))
    sums = _movie_rating_sums(spark, data_dir).withColumn(
        "avg_rating", F.col("sum_rating") / F.col("n_ratings")
    )
    joined = sums.join(films, sums["movie_id"] == films["id"])
    ranked = top_k_per_group(
        joined, ["genre"], [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")], k
    )
    return ranked.select("genre", "rank", "movie_id", "n_ratings", "avg_rating")


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: valid ratings the user gave to films of that genre, and their mean.

    Ratings are first reduced to one (count, sum) row per user and movie, then
    joined to the film genres (one row per film and genre), so a movie rated
    by very many users is joined as pre-aggregated rows; adaptive execution
    splits a skewed join partition if the genre side is too large to broadcast.
    """
    per_pair = valid_rating_rows(spark, data_dir).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    films = film_genres(catalogue(spark, data_dir))
    joined = per_pair.join(films, per_pair["movie_id"] == films["id"])
    return joined.groupBy("user_id", "genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def catalogue_titles_rated_above_three(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Titles of movies whose mean rating (all lines) is above ``threshold``.

    One row per matching catalogue line, so a repeated line repeats its title.
    """
    means = movie_means(rating_lines(spark, data_dir)).where(F.col("avg_rating") > threshold)
    titles = catalogue(spark, data_dir).where(F.col("id").isNotNull()).select("id", "title")
    joined = means.join(titles, means["movie_id"] == titles["id"])
    return joined.select("movie_id", "title", "avg_rating")


def _amount(text: Column) -> Column:
    """DECIMAL(18,2) of a plain decimal number that fits it without rounding, else null."""
    s = strip_ws(text)
    return F.when(s.rlike(r"^[+-]?([0-9]{1,16}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"), s.try_cast("decimal(18,2)"))


def typed_films(lines: DataFrame) -> DataFrame:
    """Every non-blank catalogue line: line_id, value, the typed ``film``, and the first ``reason`` it is invalid."""
    at = {name: F.get("fields", i) for i, name in enumerate(CATALOGUE_FIELDS)}

    def text(name: str) -> Column:
        return F.nullif(strip_ws(at[name]), F.lit("")).alias(name)

    colour = strip_ws(at["colour"])
    film = F.struct(
        F.col("id"), text("title"), text("director"), parse_int32(at["duration"]).alias("duration_min"),
        F.when(colour.isin("0", "1"), colour == "1").alias("colour"), text("aspect_ratio"),
        parse_int32(at["year"]).alias("year"), text("age_rating"), text("country"), text("language"),
        _amount(at["budget"]).alias("budget"), _amount(at["revenue"]).alias("revenue"), text("url"),
        F.filter(F.transform(split_items(at["genres"]), strip_ws), lambda g: g != "").alias("genres"),
    )
    rows = parse_once(
        parse_catalogue(lines.where(~is_blank("value"))).select("line_id", "value", "fields", "n_fields", "id"),
        F.struct(film.alias("film")),
    )
    reason = F.when(F.col("n_fields") != len(CATALOGUE_FIELDS), F.lit("fields"))
    for name in ("id", "duration_min", "colour", "year", "budget", "revenue"):
        reason = reason.when(F.col("film")[name].isNull(), F.lit(name))
    return rows.select("line_id", "value", "film", reason.alias("reason"))


def clean_film_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The catalogue as a typed table, one row per film id (its first valid line).

    Writes the films, and beside them the invalid lines with their reason,
    as Parquet; returns the written films.
    """
    out = output or new_folder(spark, "films")
    lines = typed_films(read_table(spark, data_dir, "catalogue_lines"))
    bad = lines.where(F.col("reason").isNotNull()).select("line_id", F.col("value").alias("line"), "reason")
    bad.write.parquet(quarantine or new_folder(spark, "film_quarantine"))
    valid = lines.where(F.col("reason").isNull()).select("line_id", "film.*")
    films = top_k_per_group(valid, ["id"], [F.asc("line_id")], 1).drop("line_id", "rank")
    films.write.parquet(out)
    return spark.read.schema(films.schema).parquet(out)


def box_office_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the films of each country and year cost, earned and were rated, with subtotals and a grand total.

    Ratings are one row per film before they meet the films, so money counts once.
    """
    rated = _movie_rating_sums(spark, data_dir).withColumnRenamed("movie_id", "id")
    films = clean_film_catalogue(spark, data_dir).select("id", "country", "year", "budget", "revenue").join(rated, "id", "left")
    level = {0: "country_year", 1: "country", 3: "all"}
    grouping = F.grouping_id()
    name = F.when(grouping == 0, level[0]).when(grouping == 1, level[1]).otherwise(level[3])
    return (
        films.rollup("country", "year")
        .agg(
            name.alias("level"),
            F.count(F.lit(1)).alias("n_films"),
            F.sum("budget").alias("budget"),
            F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum("n_ratings"), F.lit(0).cast("bigint")).alias("n_ratings"),
            (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
        )
        .select("level", "country", "year", "n_films", "budget", "revenue", "n_ratings", "avg_rating")
    )


# Reference SQL (DuckDB) of the jobs above.
_CATALOGUE = "WITH " + CATALOGUE_PARSED_CTE.strip()
PARSE_CATALOGUE_LINES_SQL = _CATALOGUE + """
SELECT line_id, n_fields, fields, id, title, director, duration, genres FROM catalogue
"""
TITLE_VOWEL_COUNTS_SQL = _CATALOGUE + """
SELECT line_id, title,
       (length(lower(title)) - length(regexp_replace(lower(title), '[aeiouáéíóú]', '', 'g')))::INTEGER AS n_vowels
FROM catalogue WHERE n_fields >= 2
"""
TITLES_WITH_FOUR_VOWELS_SQL = f"""
SELECT line_id, title FROM ({TITLE_VOWEL_COUNTS_SQL}) WHERE n_vowels >= 4
"""
CATALOGUE_GENRE_ROWS_SQL = _CATALOGUE + "SELECT line_id, id, pos, genre FROM genre_items"
FILMS_PER_GENRE_SQL = _CATALOGUE + """
SELECT genre, count(DISTINCT id)::BIGINT AS n_films FROM film_genres GROUP BY genre
"""
_RATED = RATING_CHECKED_CTE.rstrip() + ", " + CATALOGUE_PARSED_CTE.strip()
GENRE_MEAN_RATINGS_SQL = _RATED + """
SELECT f.genre, count(*)::BIGINT AS n_ratings, avg(v.rating) AS avg_rating
FROM valid_ratings v JOIN film_genres f ON v.movie_id = f.id GROUP BY f.genre
"""
TOP_RATED_MOVIES_PER_GENRE_SQL = _RATED + """
SELECT genre, rank::INTEGER AS rank, movie_id, n_ratings, avg_rating FROM (
  SELECT f.genre, m.movie_id, m.n_ratings, m.avg_rating,
         row_number() OVER (PARTITION BY f.genre ORDER BY m.avg_rating DESC, m.n_ratings DESC, m.movie_id) AS rank
  FROM (SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
        FROM valid_ratings GROUP BY movie_id) m
  JOIN film_genres f ON m.movie_id = f.id
) WHERE rank <= 5
"""
CATALOGUE_TITLES_RATED_ABOVE_THREE_SQL = _RATED + """
SELECT m.movie_id, c.title, m.avg_rating
FROM (SELECT movie_id, avg(rating) AS avg_rating FROM rating_checked GROUP BY movie_id
      HAVING avg(rating) > 3) m
JOIN catalogue c ON c.id = m.movie_id
"""
USER_GENRE_PREFERENCES_SQL = _RATED + """
SELECT v.user_id, f.genre, count(*)::BIGINT AS n_ratings, avg(v.rating) AS avg_rating
FROM valid_ratings v JOIN film_genres f ON v.movie_id = f.id GROUP BY v.user_id, f.genre
"""
_AMOUNT = r"[+-]?([0-9]{1,16}(\.[0-9]{0,2})?|\.[0-9]{1,2})"
_FILM_TEXTS = {"title": 2, "director": 3, "aspect_ratio": 6, "age_rating": 8, "country": 9, "language": 10, "url": 13}
_T = {name: f"nullif({strip_sql(f'fields[{i}]')}, '') AS {name}" for name, i in _FILM_TEXTS.items()}
_BUDGET, _REVENUE, _COLOUR = (strip_sql(f"fields[{i}]") for i in (11, 12, 5))
CLEAN_FILM_CATALOGUE_SQL = _CATALOGUE + f"""
SELECT id, {_T['title']}, {_T['director']}, {int_sql(strip_sql('fields[4]'))} AS duration_min,
       {_COLOUR} = '1' AS colour, {_T['aspect_ratio']}, {int_sql(strip_sql('fields[7]'))} AS year,
       {_T['age_rating']}, {_T['country']}, {_T['language']},
       TRY_CAST({_BUDGET} AS DECIMAL(18,2)) AS budget, TRY_CAST({_REVENUE} AS DECIMAL(18,2)) AS revenue, {_T['url']},
       list_filter(list_transform(string_split(genres, ','), lambda g: {strip_sql('g')}), lambda g: g <> '') AS genres
FROM catalogue
WHERE n_fields = 14 AND id IS NOT NULL AND duration_min IS NOT NULL AND year IS NOT NULL AND {_COLOUR} IN ('0', '1')
  AND regexp_full_match({_BUDGET}, '{_AMOUNT}') AND regexp_full_match({_REVENUE}, '{_AMOUNT}')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
"""
BOX_OFFICE_REPORT_SQL = f"""
SELECT CASE grouping(country, year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, year, count(*) AS n_films, sum(budget)::DECIMAL(28,2) AS budget, sum(revenue)::DECIMAL(28,2) AS revenue,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(total) / sum(n) AS avg_rating
FROM ({CLEAN_FILM_CATALOGUE_SQL}) films
LEFT JOIN ({RATING_CHECKED_CTE} SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid_ratings GROUP BY movie_id) rated
  ON rated.movie_id = films.id
GROUP BY ROLLUP (country, year) HAVING count(*) > 0
"""
