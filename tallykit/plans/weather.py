"""Weather jobs: temperature bands and the cleaned daily feed.

Input is ``weather_daily`` (one row per station and day as delivered, with
repeats, late rows and later corrections).  The cleaned feed keeps, per
station and day, the row with the latest ``loaded_at``; it is computed with
``max_by`` so every task pre-reduces its rows before the shuffle instead of
sorting whole station-day groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.functions.dates import utc_date
from tallykit.operators.bands import COLD, HOT, MILD, band, band_counts
from tallykit.plans.sql_parts import LATEST_WEATHER_CTE, band_sql
from tallykit.sources.tables import read_table
from tallykit.sources.text import scan_csv_inferred

WEATHER_COLUMNS = (
    "station", "obs_date", "weather_code", "temperature_max_c", "temperature_min_c",
    "precipitation_mm", "wind_speed_max_kmh", "loaded_at",
)

DAYS_PER_DECADE = 3652.5


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather_daily table as delivered."""
    return read_table(spark, data_dir, "weather_daily")


def latest_per_station_day(feed: DataFrame) -> DataFrame:
    """One row per (station, obs_date): the delivered row with the latest ``loaded_at``.

    Rows tied on the latest ``loaded_at`` are identical, so taking each column
    with its own ``max_by`` gives the values of that one row; the fixed-width
    buffers let Spark hash-aggregate (partially, before the shuffle) instead
    of sorting every task's rows.
    """
    rest = [c for c in WEATHER_COLUMNS if c not in ("station", "obs_date", "loaded_at")]
    latest = feed.groupBy("station", "obs_date").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in rest], F.max("loaded_at").alias("loaded_at")
    )
    return latest.select("station", "obs_date", *rest, "loaded_at")


def weather_day_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with its band: above 30 hot, below 15 cold, else mild."""
    w = weather(spark, data_dir)
    return w.select(
        "station", "obs_date", "loaded_at", "temperature_max_c",
        band(F.col("temperature_max_c")).alias("day_category"),
    )


def hot_cold_mild_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per band (repeats and corrections each count)."""
    return band_counts(weather(spark, data_dir), "temperature_max_c")


def hot_cold_mild_from_csv(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The same band counts over a weather CSV export with a header (types inferred)."""
    return band_counts(scan_csv_inferred(spark, path), column)


def latest_weather_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed: the latest delivered row of every station and day."""
    return latest_per_station_day(weather(spark, data_dir))


def clean_day_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days per band over the cleaned feed."""
    return band_counts(latest_weather_per_station_day(spark, data_dir), "temperature_max_c")


def yearly_band_counts_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year of obs_date: hot, cold and mild station-days (0 when none)."""
    days = latest_weather_per_station_day(spark, data_dir).withColumn(
        "_band", band(F.col("temperature_max_c"))
    )
    return days.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count_if(F.col("_band") == HOT).cast("bigint").alias("hot"),
        F.count_if(F.col("_band") == COLD).cast("bigint").alias("cold"),
        F.count_if(F.col("_band") == MILD).cast("bigint").alias("mild"),
        F.count(F.lit(1)).alias("days"),
    )


def monthly_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month of the cleaned feed: days, and min, mean and max of the daily maximum.

    Null and NaN maxima are left out of the three statistics but the day counts.
    """
    days = latest_weather_per_station_day(spark, data_dir)
    t = F.col("temperature_max_c")
    known = F.when(t.isNotNull() & ~F.isnan(t), t)
    return days.groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min(known).alias("min_max_c"),
        F.avg(known).alias("mean_max_c"),
        F.max(known).alias("max_max_c"),
    )


def approx_temperature_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Per station, approximate 10th, 50th and 90th percentiles of the daily maximum.

    Null and NaN maxima are left out; rank error is at most n / ``accuracy``.
    """
    t = F.col("temperature_max_c")
    temps = weather(spark, data_dir).where(t.isNotNull() & ~F.isnan(t))
    q = temps.groupBy("station").agg(
        F.percentile_approx("temperature_max_c", [0.1, 0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(
        "station", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def weather_feed_quality(spark: SparkSession, data_dir: str, late_days: int = 1) -> DataFrame:
    """Per station: rows delivered, station-days, exact repeats, corrected days, late rows.

    A repeat is a delivered row identical to an earlier one; a corrected day
    has rows with more than one ``loaded_at``; a row is late when it arrived
    after the end of the day ``late_days`` after its ``obs_date`` (UTC).
    Two aggregations, each partially reduced before its shuffle.
    """
    feed = weather(spark, data_dir)
    arrival_day = utc_date(F.col("loaded_at"))
    per_day = feed.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("loaded_at").alias("_loads"),
        F.count_if(F.datediff(arrival_day, F.col("obs_date")) > late_days).alias("_late"),
    )
    return per_day.groupBy("station").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.col("_rows") - F.col("_loads")).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("_loads") > 1).cast("bigint").alias("n_corrected_days"),
        F.sum("_late").cast("bigint").alias("n_late_rows"),
    )


def hot_and_cold_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Heat waves and cold spells: unbroken runs of at least ``min_days`` hot or cold days of a station.

    Within a station and band, the date less the row number stays the same
    exactly as long as no day is missing, so it names the run.
    """
    days = latest_weather_per_station_day(spark, data_dir).withColumn("day_category", band(F.col("temperature_max_c")))
    extreme = days.where(F.col("obs_date").isNotNull() & (F.col("day_category") != MILD))
    place = F.row_number().over(Window.partitionBy("station", "day_category").orderBy("obs_date"))
    t = F.col("temperature_max_c")
    known = F.when(~F.isnan(t), t)
    return (
        extreme.withColumn("_run", F.unix_date("obs_date") - place)
        .groupBy("station", "day_category", "_run")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.when(F.col("day_category") == HOT, F.max(known)).otherwise(F.min(known)).alias("extreme_c"),
        )
        .where(F.col("n_days") >= min_days)
        .select("station", "first_day", "last_day", "day_category", "n_days", "extreme_c")
    )


def _finite(name: str) -> Column:
    """The value unless it is null, NaN or infinite."""
    return F.when(F.abs(name) < float("inf"), F.col(name))


def complete_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unbroken daily series per station; missing days and values lie on the line between known neighbours.

    Known neighbours are found among the delivered days, and only then is every
    gap spread into its days.  A value without a known one on both sides stays null.
    """
    series = {"temperature_max_c": "max_filled", "temperature_min_c": "min_filled"}
    days = latest_weather_per_station_day(spark, data_dir)
    onward = Window.partitionBy("station").orderBy("obs_date")
    # Looking ahead is looking back in descending order, which needs one pass over a station.
    back = Window.partitionBy("station").orderBy(F.desc("obs_date")).rowsBetween(Window.unboundedPreceding, -1)
    known = {c: F.when(_finite(c).isNotNull(), F.struct(F.col("obs_date").alias("day"), F.col(c).alias("t"))) for c in series}
    beside = days.select(
        "station",
        "obs_date",
        F.lead("obs_date").over(onward).alias("_next"),
        *[F.last(k, ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_before_{c}") for c, k in known.items()],
        *[F.last(k, ignorenulls=True).over(back).alias(f"_after_{c}") for c, k in known.items()],
    )
    until = F.coalesce(F.date_sub("_next", 1), F.col("obs_date"))
    every_day = beside.withColumn("obs_date", F.explode(F.sequence("obs_date", until)))

    def columns(name: str, filled: str) -> list[Column]:
        before, after = F.col(f"_before_{name}"), F.col(f"_after_{name}")
        is_known = F.coalesce(before["day"] == F.col("obs_date"), F.lit(False))
        passed, apart = F.datediff("obs_date", before["day"]), F.datediff(after["day"], before["day"])
        between = F.round(before["t"] + (after["t"] - before["t"]) * passed / apart, 6)
        return [F.when(is_known, before["t"]).otherwise(between).alias(name), (~is_known & between.isNotNull()).alias(filled)]

    return every_day.select("station", "obs_date", *[c for pair in series.items() for c in columns(*pair)])


def warming_trend_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend of each station's daily maximum in degrees a decade, freed from the seasons.

    The line is fitted through each day's deviation from the mean of its month of the year.
    """
    t = _finite("temperature_max_c")
    days = latest_weather_per_station_day(spark, data_dir).where(t.isNotNull())
    usual = F.avg("temperature_max_c").over(Window.partitionBy("station", F.month("obs_date")))
    deviations = days.select("station", F.unix_date("obs_date").alias("_day"), (F.col("temperature_max_c") - usual).alias("_off"))
    return deviations.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.round(F.regr_slope("_off", "_day") * DAYS_PER_DECADE, 6).alias("trend_c_per_decade"),
    )


# Reference SQL (DuckDB) of the jobs above.
WEATHER_DAY_BANDS_SQL = f"""
SELECT station, obs_date, loaded_at, temperature_max_c, {band_sql('temperature_max_c')} AS day_category
FROM weather_daily
"""
HOT_COLD_MILD_DAY_COUNTS_SQL = f"""
SELECT {band_sql('temperature_max_c')} AS day_category, count(*)::BIGINT AS count
FROM weather_daily GROUP BY 1
"""
LATEST_WEATHER_PER_STATION_DAY_SQL = LATEST_WEATHER_CTE + "SELECT * FROM latest_weather"
CLEAN_DAY_BAND_COUNTS_SQL = LATEST_WEATHER_CTE + f"""
SELECT {band_sql('temperature_max_c')} AS day_category, count(*)::BIGINT AS count
FROM latest_weather GROUP BY 1
"""
YEARLY_BAND_COUNTS_PER_STATION_SQL = LATEST_WEATHER_CTE + f"""
SELECT station, year(obs_date)::INTEGER AS year,
       count(*) FILTER (WHERE {band_sql('temperature_max_c')} = 'Caluroso')::BIGINT AS hot,
       count(*) FILTER (WHERE {band_sql('temperature_max_c')} = 'Frio')::BIGINT AS cold,
       count(*) FILTER (WHERE {band_sql('temperature_max_c')} = 'Templado')::BIGINT AS mild,
       count(*)::BIGINT AS days
FROM latest_weather GROUP BY 1, 2
"""
STATION_BAND_COUNTS_SQL = f"""
SELECT station, {band_sql('temperature_max_c')} AS day_category, count(*)::BIGINT AS count
FROM weather_daily GROUP BY 1, 2
"""
WEATHER_FEED_QUALITY_SQL = """
SELECT station, sum(r)::BIGINT AS n_rows, count(*)::BIGINT AS n_days,
       sum(r - l)::BIGINT AS n_repeats, count(*) FILTER (WHERE l > 1)::BIGINT AS n_corrected_days,
       sum(late)::BIGINT AS n_late_rows
FROM (
  SELECT station, obs_date, count(*) AS r, count(DISTINCT loaded_at) AS l,
         count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - obs_date > 1) AS late
  FROM weather_daily GROUP BY station, obs_date
) GROUP BY station
"""
MONTHLY_TEMPERATURE_SUMMARY_SQL = LATEST_WEATHER_CTE + """
SELECT station, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, count(*)::BIGINT AS days,
       min(CASE WHEN NOT isnan(temperature_max_c) THEN temperature_max_c END) AS min_max_c,
       avg(CASE WHEN NOT isnan(temperature_max_c) THEN temperature_max_c END) AS mean_max_c,
       max(CASE WHEN NOT isnan(temperature_max_c) THEN temperature_max_c END) AS max_max_c
FROM latest_weather GROUP BY 1, 2, 3
"""
HOT_AND_COLD_SPELLS_SQL = LATEST_WEATHER_CTE.rstrip() + f""", banded AS (
  SELECT station, obs_date, temperature_max_c AS t, {band_sql('temperature_max_c')} AS day_category,
         lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS day_before,
         lag({band_sql('temperature_max_c')}) OVER (PARTITION BY station ORDER BY obs_date) AS band_before
  FROM latest_weather WHERE obs_date IS NOT NULL
), runs AS (
  SELECT *, sum(CASE WHEN day_before = obs_date - 1 AND band_before = day_category THEN 0 ELSE 1 END)
              OVER (PARTITION BY station ORDER BY obs_date) AS run
  FROM banded
)
SELECT station, min(obs_date) AS first_day, max(obs_date) AS last_day, day_category, count(*)::INTEGER AS n_days,
       CASE WHEN day_category = 'Caluroso' THEN max(CASE WHEN NOT isnan(t) THEN t END)
            ELSE min(CASE WHEN NOT isnan(t) THEN t END) END AS extreme_c
FROM runs WHERE day_category <> 'Templado' GROUP BY station, run, day_category HAVING count(*) >= 3
"""
_KNOWN = LATEST_WEATHER_CTE.rstrip() + """, known AS (
  SELECT station, obs_date, CASE WHEN isfinite(temperature_max_c) THEN temperature_max_c END AS hi,
         CASE WHEN isfinite(temperature_min_c) THEN temperature_min_c END AS lo
  FROM latest_weather
)"""


def _filled_sql(t: str) -> str:
    """SQL of a day's value and of whether it was filled in; ``before`` and ``after`` are windows."""
    day = f"CASE WHEN {t} IS NOT NULL THEN obs_date END"
    t0, t1 = f"last_value({t} IGNORE NULLS) OVER before", f"first_value({t} IGNORE NULLS) OVER after"
    d0, d1 = f"last_value({day} IGNORE NULLS) OVER before", f"first_value({day} IGNORE NULLS) OVER after"
    line = f"round({t0} + ({t1} - {t0}) * (obs_date - {d0}) / ({d1} - {d0}), 6)"
    return f"coalesce({t}, {line}), {t} IS NULL AND {t0} IS NOT NULL AND {t1} IS NOT NULL"


COMPLETE_WEATHER_SERIES_SQL = _KNOWN + f""", days AS (
  SELECT station, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM known GROUP BY station
)
SELECT station, obs_date, {_filled_sql('hi')}, {_filled_sql('lo')}
FROM days LEFT JOIN known USING (station, obs_date)
WINDOW before AS (PARTITION BY station ORDER BY obs_date ROWS UNBOUNDED PRECEDING),
       after AS (PARTITION BY station ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
WARMING_TREND_PER_STATION_SQL = _KNOWN + """
SELECT station, count(*) AS n_days, round(regr_slope(off, day) * 3652.5, 6) AS trend_c_per_decade
FROM (SELECT station, obs_date - DATE '1970-01-01' AS day,
             hi - avg(hi) OVER (PARTITION BY station, month(obs_date)) AS off
      FROM known WHERE hi IS NOT NULL)
GROUP BY station
"""
