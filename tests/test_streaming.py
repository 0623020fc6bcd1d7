"""Streaming jobs: files arrive in several batches and the job stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from tallykit.plans import books, ratings, stores
from tallykit.streaming import books as sbooks
from tallykit.streaming import ratings as sratings
from tallykit.streaming import weather as sweather
from tallykit.streaming.common import write_batch
from tallykit.streaming.ratings import StreamFolders
from tests.tables import RATING_DDL, rating_rows, table_folder

DAY = 86400
T0 = 1_600_000_000


def drop(spark, landing, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(landing)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_movie_means_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
    first = rating_rows(["1::10::4::1", "2::10::2::2", "::10::x::3"], "a.dat", 1)
    second = rating_rows(["1::10::4::1", "3::11::5::4", ""], "b.dat", 10)
    drop(spark, landing, first, RATING_DDL)
    schema = spark.read.parquet(landing).schema
    sratings.run_movie_averages(spark, landing, schema, folders)
    drop(spark, landing, second, RATING_DDL)
    sratings.run_movie_averages(spark, landing, schema, folders)  # restart: resumes
    sratings.run_movie_averages(spark, landing, schema, folders)  # nothing new: no change
    got = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in sratings.movie_averages_table(spark, folders).collect()}
    assert got == {10: (3, 10 / 3), 11: (1, 5.0), None: (0, None)}


def test_ingest_writes_each_line_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "cp"), os.path.join(scratch, "ok"), os.path.join(scratch, "bad"))
    lines = ["1::10::4::1", "bad line", "", "2::11::0::2", "1::10::4::1"]
    for i in range(0, len(lines), 2):
        drop(spark, landing, rating_rows(lines[i:i + 2], f"f{i}.dat", i + 1), RATING_DDL)
    schema = spark.read.parquet(landing).schema
    sratings.run_rating_ingest(spark, landing, schema, folders, max_files=1)
    sratings.run_rating_ingest(spark, landing, schema, folders, max_files=1)
    ok = sorted(r["line_id"] for r in sratings.ingested_ratings(spark, folders).collect())
    bad = {r["line_id"]: r["reason"] for r in sratings.ingested_quarantine(spark, folders).collect()}
    assert ok == [1, 5]
    assert bad == {2: "fields", 4: "range"}


def test_daily_counts_keep_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
    early = [f"1::10::4::{T0 + d * DAY}" for d in range(0, 100, 10)]
    late = [f"2::10::2::{T0 + 20 * DAY + 5}", f"3::10::3::{T0 + 50 * DAY}"]  # up to 80 days late
    drop(spark, landing, rating_rows(early, "a.dat", 1), RATING_DDL)
    drop(spark, landing, rating_rows(late, "b.dat", 100), RATING_DDL)
    schema = spark.read.parquet(landing).schema
    sratings.run_daily_rating_counts(spark, landing, schema, folders, max_files=1)
    got = {str(r["day"]): r["n_ratings"] for r in sratings.daily_rating_counts_table(spark, folders).collect()}
    assert sum(got.values()) == 12
    assert max(got.values()) == 2


def test_stream_results_equal_batch_results(spark, sf0001, scratch):
    means = sratings.streaming_movie_averages(spark, sf0001)
    batch = ratings.movie_average_ratings(spark, sf0001)
    assert rows_of(means.select("movie_id", "avg_rating")) == rows_of(batch)
    words = sbooks.streaming_book_word_counts(spark, sf0001)
    assert rows_of(words) == rows_of(books.word_totals(books.book_lines(spark, sf0001)))
    latest = sweather.streaming_latest_weather_per_station_day(spark, sf0001)
    assert latest.count() == latest.select("station", "obs_date").distinct().count()


def test_latest_weather_late_correction_wins(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "cp"), os.path.join(scratch, "out"))
    ddl = ("station string, obs_date date, weather_code int, temperature_max_c double, temperature_min_c double, "
           "precipitation_mm double, wind_speed_max_kmh double, loaded_at timestamp")
    d = dt.date(2020, 1, 1)
    t = dt.datetime(2020, 1, 2)
    drop(spark, landing, [("S", d, 1, 20.0, 5.0, 0.0, 3.0, t + dt.timedelta(days=30))], ddl)
    drop(spark, landing, [("S", d, 1, 10.0, 5.0, 0.0, 3.0, t), ("S", d, 1, 10.0, 5.0, 0.0, 3.0, t)], ddl)
    schema = spark.read.parquet(landing).schema
    sweather.run_latest_weather(spark, landing, schema, folders, max_files=1)
    got = [r["temperature_max_c"] for r in sweather.latest_weather_table(spark, folders).collect()]
    assert got == [20.0]


def test_a_replayed_batch_is_written_once(spark, scratch):
    out = os.path.join(scratch, "table")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(batch, out, 0)
    write_batch(batch.where("k = 1"), out, 1)
    write_batch(batch.where("k = 1"), out, 1)  # the same batch again after a failure
    assert sorted(r["k"] for r in spark.read.parquet(out).collect()) == [1, 1, 2]


def test_exports_without_valid_or_without_bad_lines(spark, scratch):
    for name, lines, valid, bad in (("clean", ["1::10::4::1"], 1, 0), ("broken", ["x", "1::2"], 0, 2)):
        data = table_folder(spark, rating_lines=(rating_rows(lines), RATING_DDL))
        folders = StreamFolders(*[os.path.join(scratch, name, part) for part in ("cp", "ok", "bad")])
        assert sratings.restartable_rating_ingest(spark, data, folders).count() == valid
        assert sratings.ingested_quarantine(spark, folders).count() == bad
        assert sratings.streaming_daily_rating_counts(spark, data).count() == valid
        assert stores.latest_rating_per_user_movie(spark, data).count() == valid


def test_files_beside_a_table_are_not_read(spark):
    ddl = "line_id bigint, book string, line_no bigint, value string"
    data = table_folder(spark, book_lines=([(1, "B", 1, "uno dos dos")], ddl))
    shutil.copytree(f"{data}/book_lines.parquet", f"{data}/book_lines.parquet.bak")
    assert rows_of(sbooks.streaming_book_word_counts(spark, data)) == [("dos", 2), ("uno", 1)]
