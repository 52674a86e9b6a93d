"""Reports over staged movies, ratings and tags.

Design rules used throughout:

* Ratings are reduced per movie (or per user and movie) *before* they meet the
  genre list, so a join multiplies small pre-aggregated rows, not raw ratings.
* Distinct counts that only need one distinct column per group use
  ``count_distinct`` (a two-level aggregate with a map-side first level).
* Joins carry no broadcast hints; AQE broadcasts a side only after measuring
  it below the threshold and splits skewed partitions (a popular movie) when
  both sides shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import normalise_tag, split_genres


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Distinct ``(movieId, genre)`` pairs of the staged catalogue with a non-NULL id."""
    return (
        split_genres(movies.select("movieId", "genres").where(F.col("movieId").isNotNull()))
        .select("movieId", "genre")
        .distinct()
    )


def _per_movie(ratings: DataFrame) -> DataFrame:
    """Rows, non-NULL ratings and their sum per non-NULL movie."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated movies, rating rows (NULL ratings counted) and the mean rating."""
    per_movie = _per_movie(ratings)
    return (
        genre_pairs(movies)
        .join(per_movie, "movieId")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("num_movies"),
            F.sum("rows").alias("num_ratings"),
            (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
        )
        .select("genre", "num_movies", F.col("num_ratings").cast("bigint"), "avg_rating")
    )


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: rating rows the user gave to that genre's movies and their mean.

    Nearly every ``(userId, movieId)`` is distinct, so reducing ratings per
    user and movie first would shuffle them without shrinking them.  Few
    ratings of one file share a user and genre either, so they are dealt out by
    both before they are counted: a task then holds its own groups only, not
    nearly every row that it has read.
    """
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    return (
        keyed.join(genre_pairs(movies), "movieId")
        .select("userId", "genre", "rating")
        .repartition("userId", "genre")
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """For each unordered pair of different genres, the movies listing both.

    The pairs are formed per movie from its own genre list (a handful of
    tokens), never across movies, so the work is the sum of squared list
    lengths, bounded by the catalogue.
    """
    per_movie = genre_pairs(movies).groupBy("movieId").agg(F.array_sort(F.collect_set("genre")).alias("gs"))
    pairs = per_movie.select(
        "movieId",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("gs"),
                    lambda a, i: F.transform(
                        F.slice(F.col("gs"), i + 2, F.greatest(F.size("gs") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("num_movies")
    )


def approx_rating_quantiles_per_genre(movies: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre: exact rating count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per genre, built map-side,
    with rank error at most ``1 / accuracy`` of the count.
    """
    rated = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()).select("movieId", "rating")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        rated.join(genre_pairs(movies), "movieId")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_ratings"), q.alias("q"))
        .select("genre", "num_ratings", F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p90_rating"))
    )


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    """Distinct catalogued movie ids per release year, NULL year as its own row."""
    return movies.groupBy("yearOfRelease").agg(F.count_distinct("movieId").alias("num_movies"))


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per distinct rating value, NULL included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("num_ratings"))


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, distinct raters and mean rating.

    The month is cut from the instant in UTC whatever the session zone.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int"))
    month = F.trunc(utc_day, "month")
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.count_distinct("userId").alias("num_users"),
        F.avg("rating").alias("avg_rating"),
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.count_distinct("movieId").alias("num_movies"),
            F.avg("rating").alias("avg_rating"),
            F.min("timestamp").alias("first_rated"),
            F.max("timestamp").alias("last_rated"),
        )
    )


def movie_rating_span(ratings: DataFrame) -> DataFrame:
    """Per movie: first and last rating time and distinct raters."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.min("timestamp").alias("first_rated"),
            F.max("timestamp").alias("last_rated"),
            F.count_distinct("userId").alias("num_users"),
        )
    )


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per movie: exact rating rows and a HyperLogLog++ estimate of distinct raters.

    The sketch is built map-side and merged, so a popular movie costs one
    fixed-size sketch per task instead of a shuffle of its distinct users.
    """
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.approx_count_distinct("userId", rsd).alias("approx_users"),
        )
    )


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated movie ids absent from the catalogue, with their rating rows.

    Ratings are counted per movie first; the anti join then compares one row
    per movie with the catalogue ids.
    """
    per_movie = ratings.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("num_ratings")
    )
    return per_movie.join(movies.select("movieId").where(F.col("movieId").isNotNull()), "movieId", "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows with a non-NULL id that no rating row carries; repeats stay."""
    rated = ratings.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    return movies.where(F.col("movieId").isNotNull()).join(rated, "movieId", "left_anti")


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Catalogue ids on two or more rows, with the number of distinct ``(title, genres)``.

    The struct of a row is never NULL even when its fields are, so NULL
    equals NULL in the distinct count; the count runs as a two-level
    aggregate and never gathers one id's rows in one place.
    """
    return (
        movies.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct(F.struct(F.col("title"), F.col("genres"))).alias("num_versions"),
        )
        .where(F.col("num_rows") >= 2)
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring at least twice (NULL equal to NULL) with their number of copies."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def latest_rating_per_key(ratings: DataFrame) -> DataFrame:
    """One row per non-NULL ``(userId, movieId)``: greatest timestamp, then greatest rating.

    ``max_by`` over a struct is a plain aggregate, so it runs map-side and the
    shuffle carries one row per key and task; NULL orders below any value.
    """
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    best = F.max(F.struct(F.col("timestamp"), F.col("rating")))
    return keyed.groupBy("userId", "movieId").agg(best.alias("best")).select(
        "userId", "movieId", F.col("best.rating").alias("rating"), F.col("best.timestamp").alias("timestamp")
    )


def rating_history(ratings: DataFrame) -> DataFrame:
    """Per ``(userId, movieId)``, every rating ever given and the period in which it held.

    Only the times of rating count: repeated rows change nothing.  Of several
    ratings at one instant the greatest counts.  A period begins where the
    rating differs from the one before and ends where the next begins.
    """
    by_time = Window.partitionBy("userId", "movieId").orderBy("timestamp")
    before = F.lag(F.struct("rating")).over(by_time)
    return (
        ratings.dropna(subset=["userId", "movieId", "timestamp"])
        # One shuffle by key serves the aggregate and both windows.
        .repartition("userId", "movieId")
        .groupBy("userId", "movieId", "timestamp")
        .agg(F.max("rating").alias("rating"))
        .withColumn("same", before.eqNullSafe(F.struct("rating")))
        .where(~F.col("same"))
        .select(
            "userId",
            "movieId",
            "rating",
            F.col("timestamp").alias("valid_from"),
            F.lead("timestamp").over(by_time).alias("valid_to"),
        )
    )


def normalised_tags(tags: DataFrame) -> DataFrame:
    """Staged tags with the tag normalised; NULL or blank tags left out."""
    return tags.withColumn("tag", normalise_tag("tag")).where(F.col("tag").isNotNull())


def movie_tag_counts(tags: DataFrame) -> DataFrame:
    """Per movie and normalised tag: uses and distinct users."""
    return (
        normalised_tags(tags)
        .where(F.col("movieId").isNotNull())
        .groupBy("movieId", "tag")
        .agg(F.count(F.lit(1)).alias("num_tags"), F.count_distinct("userId").alias("num_users"))
    )


def tag_vocabulary(tags: DataFrame) -> DataFrame:
    """Per normalised tag: uses, distinct movies and distinct users."""
    return (
        normalised_tags(tags)
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("num_tags"),
            F.count_distinct("movieId").alias("num_movies"),
            F.count_distinct("userId").alias("num_users"),
        )
    )


def arrival_lateness(arrivals: DataFrame, lateness_seconds: int = 86400) -> DataFrame:
    """Per arrived file: rows, rows without a usable time, late rows and the greatest delay.

    ``arrivals`` holds ``file_name``, ``arrived_at`` and typed ``timestamp``.
    A row is late when its event time lies more than ``lateness_seconds``
    before the file's arrival; delays are whole seconds and may be negative.
    """
    delay = F.unix_seconds("arrived_at") - F.unix_seconds("timestamp")
    return arrivals.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("untimed"),
        F.count(F.when(delay > F.lit(lateness_seconds), 1)).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def tag_genre_profile(movies: DataFrame, tags: DataFrame, top: int = 10) -> DataFrame:
    """Per genre, its ``top`` most used normalised tags: uses on the genre's movies and tagged movies.

    Tags are counted per movie and tag first, so the join with the genre list
    multiplies one row per movie and tag, not one per tag use; the per-genre
    ranking keeps ``top`` rows per genre before its shuffle.
    """
    per_movie = (
        normalised_tags(tags)
        .where(F.col("movieId").isNotNull())
        .groupBy("movieId", "tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    per_genre = (
        per_movie.join(genre_pairs(movies), "movieId")
        .groupBy("genre", "tag")
        .agg(F.sum("uses").cast("bigint").alias("num_tags"), F.count(F.lit(1)).alias("num_movies"))
    )
    order = Window.partitionBy("genre").orderBy(F.col("num_tags").desc(), F.col("tag").asc())
    return (
        per_genre.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("genre", "rank", "tag", "num_tags", "num_movies")
    )


def rating_drift_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar year of rating: rating rows and mean rating (not rounded)."""
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int")))
    return (
        ratings.where(F.col("movieId").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("movieId", year.alias("year"))
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )


def rating_cube(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows and mean rating by genre, year and month (UTC), with every subtotal.

    ``all_genres``, ``all_years`` and ``all_months`` tell totals from ordinary
    NULL groups: movies without a genre, ratings without a time.  A rating
    counts under each genre of its movie, but once where genres are totalled.
    Ratings are added up per movie and month before they meet the genres.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int"))
    monthly = ratings.groupBy("movieId", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )

    def totals(grouped: GroupedData, genre: Column, all_genres: bool) -> DataFrame:
        sums = grouped.agg(
            F.grouping("year").cast("boolean").alias("all_years"),
            F.grouping("month").cast("boolean").alias("all_months"),
            F.sum("rows").alias("num_ratings"),
            (F.sum("rating_sum") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"),
        )
        return sums.select(
            genre.alias("genre"), "year", "month", F.lit(all_genres).alias("all_genres"), "all_years", "all_months", "num_ratings", "avg_rating"
        )

    by_genre = monthly.join(genre_pairs(movies), "movieId", "left").groupingSets(
        [["genre", "year", "month"], ["genre", "year"], ["genre", "month"], ["genre"]], "genre", "year", "month"
    )
    return totals(by_genre, F.col("genre"), False).union(
        totals(monthly.cube("year", "month"), F.lit(None).cast("string"), True)
    )


def row_and_key_counts(frame: DataFrame, key: str) -> DataFrame:
    """One row: ``num_rows`` and ``num_keys``, the distinct values of ``key`` with NULL counted as one.

    Grouping by the key first counts a NULL key as one group, which
    ``count_distinct`` would skip; the second aggregate runs over one row per key.
    """
    per_key = frame.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).alias("num_keys"),
    )
