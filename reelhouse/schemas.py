"""Fixed schemas of the raw files and the staged tables.

Raw files are read with these schemas and never with inference, so a column
binds by position and a malformed value stays text until it is typed.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_MOVIES = _text("movieId", "title", "genres")
RAW_RATINGS = _text("userId", "movieId", "rating", "timestamp")
RAW_TAGS = _text("userId", "movieId", "tag", "timestamp")

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
        T.StructField("yearOfRelease", T.IntegerType(), True),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("userId", T.IntegerType(), True),
        T.StructField("movieId", T.IntegerType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("userId", T.IntegerType(), True),
        T.StructField("movieId", T.IntegerType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movieId", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("yearOfRelease", T.IntegerType(), True),
        T.StructField("genre", T.StringType(), True),
    ]
)

RANKING = T.StructType(
    list(MOVIES.fields)
    + [
        T.StructField("num_ratings", T.LongType(), True),
        T.StructField("avg_rating", T.DoubleType(), True),
    ]
)

RATING_KEY = ["userId", "movieId"]
