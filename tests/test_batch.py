"""The batch run on a fixed output folder, and the read paths of the stored tables."""

from __future__ import annotations

import glob
import os

from table_checks import assert_same_rows, rows_of
from reelhouse.plans import batch, exports
from reelhouse.plans.ranking_jobs import top_movies
from reelhouse.operators import staging
from reelhouse.sources import raw, tables


def _outputs(spark, out):
    return {
        "movies": rows_of(tables.read_movies(spark, out.movies)),
        "ratings": rows_of(tables.read_ratings(spark, out.ratings)),
        "tags": rows_of(tables.read_tags(spark, out.tags)),
        "genres": rows_of(spark.read.parquet(out.genres)),
        "top": rows_of(exports.read_ranking_csv(spark, out.top_movies_csv)),
    }


def test_second_run_replaces_every_output(spark, sf001, tmp_path):
    def read(name):
        return raw.read_raw_table(spark, sf001, name)

    root = str(tmp_path / "batch")
    first = _outputs(spark, batch.run_batch(spark, read("raw_movies"), read("raw_ratings"), read("raw_tags"), read("rating_changes"), root))
    out = batch.run_batch(spark, read("raw_movies"), read("raw_ratings"), read("raw_tags"), read("rating_changes"), root)
    second = _outputs(spark, out)
    for name in first:
        assert_same_rows(second[name], first[name])
    assert len(glob.glob(os.path.join(out.top_movies_csv, "part-*.csv"))) == 1
    # The top ten is written before the change set is merged.
    assert second["top"] == rows_of(top_movies(spark, sf001))


def test_movie_lookup_reads_one_bucket(spark, sf001, tmp_path):
    path = str(tmp_path / "ratings")
    tables.write_bucketed_ratings(staging.cast_ratings(raw.read_raw_table(spark, sf001, "raw_ratings")), path)
    lookup = tables.read_movie_ratings(spark, path, 1)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(movie_bucket_16" in plan and "= 1)]" in plan
    assert "PushedFilters: [IsNotNull(movieId), EqualTo(movieId,1)]" in plan
    expected = staging.cast_ratings(raw.read_raw_table(spark, sf001, "raw_ratings")).where("movieId = 1")
    # Spoil every data file of the other buckets: the lookup must not open them.
    for f in glob.glob(os.path.join(path, "movie_bucket_16=*", "*.parquet")):
        if "movie_bucket_16=1" + os.sep not in f:
            with open(f, "wb") as out:
                out.write(b"not parquet")
    assert_same_rows(rows_of(lookup), rows_of(expected))


def test_per_movie_layout_reads_back_in_declared_order(spark, sf001, tmp_path):
    path = str(tmp_path / "by_movie")
    typed = staging.cast_ratings(raw.read_raw_table(spark, sf001, "raw_ratings"))
    tables.write_ratings_by_movie(typed, path)
    back = tables.read_ratings(spark, path)
    assert back.columns == ["userId", "movieId", "rating", "timestamp"]
    assert_same_rows(rows_of(back), rows_of(typed))
    assert any(d == "movieId=__HIVE_DEFAULT_PARTITION__" for d in os.listdir(path))


def test_movie_filter_reaches_the_parquet_scan(spark, sf001):
    from reelhouse.plans import table_jobs

    df = table_jobs.filter_by_movie(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(movieId), EqualTo(movieId,1)]") >= 1
    assert {r["stage"] for r in df.collect()} <= {"movies", "genres"}


def test_date_filter_uses_the_utc_day_in_any_session_zone(spark, tmp_path):
    from reelhouse.plans import table_jobs
    from reelhouse.schemas import RAW_RATINGS

    # Made-up ratings around midnight of 2000-07-30 UTC (London is one hour ahead then).
    rows = [
        ("1", "1", "4.0", "964958400"),  # 12:00 UTC
        ("1", "1", "4.0", "964999800"),  # 23:30 UTC, already 07-31 in London
        ("1", "1", "4.0", "964913400"),  # 23:30 UTC the day before, 07-30 in London
        ("1", "1", "3.0", "964958400"),
        ("2", "1", "4.0", "964958400"),
        (None, "1", "4.0", "964958400"),
    ]
    tables_dir = str(tmp_path / "tables")
    spark.createDataFrame(rows, RAW_RATINGS).write.parquet(f"{tables_dir}/raw_ratings.parquet")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        got = sorted(r["timestamp"].timestamp() for r in table_jobs.filter_ratings_on_date(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [964958400.0, 964999800.0]


def test_batch_command_line_on_csv_files(spark, tmp_path):
    # Made-up delivered files: one movie with five ratings, one tag, no change set.
    movies = tmp_path / "movies.csv"
    movies.write_text('movieId,title,genres\n1,"Lighthouse, The (1988)",Drama|Mystery\n2,Echo (1999),Drama\n')
    ratings = tmp_path / "ratings.csv"
    ratings.write_text("userId,movieId,rating,timestamp\n" + "".join(f"{u},1,4.5,{1000 + u}\n" for u in range(5)) + "9,2,bad,1\n")
    tags = tmp_path / "tags.csv"
    tags.write_text('userId,movieId,tag,timestamp\n1,1,"slow, but worth it",1445714996\n')
    out = tmp_path / "out"
    batch.main(["--movies", str(movies), "--ratings", str(ratings), "--tags", str(tags), "--out", str(out), "--buckets", "4"])
    top = exports.read_ranking_csv(spark, str(out / "top10-films-by-avg-rating.csv")).collect()
    assert [(r["movieId"], r["title"], r["num_ratings"], r["avg_rating"]) for r in top] == [
        (1, "Lighthouse, The (1988)", 5, 4.5)
    ]
    assert tables.stored_bucket_count(spark, str(out / "staged" / "ratings")) == 4
    assert tables.read_tags(spark, str(out / "staged" / "tags")).first()["tag"] == "slow, but worth it"
    assert spark.read.parquet(str(out / "split-movie-genres")).count() == 3
