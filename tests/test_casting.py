"""Typing rules, year rules, genre split, tag normalisation and CSV reading on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelhouse.functions.casting import epoch_to_timestamp, parse_int, parse_rating
from reelhouse.functions.text import normalise_tag, split_genres
from reelhouse.functions.years import year_first_digits, year_in_parentheses
from reelhouse.operators import staging
from reelhouse.plans.exports import csv_writer_options
from reelhouse.schemas import RAW_MOVIES, RAW_RATINGS, RAW_TAGS
from reelhouse.sources.raw import scan_movies_csv, scan_ratings_csv, scan_tags_csv

UTC = dt.timezone.utc

INT_CASES = [
    ("12", 12),
    (" 12 ", 12),
    ("\t7\n", 7),
    ("12.0", 12),
    ("12.7", 12),
    ("3.7", 3),
    ("-4", -4),
    ("+5", 5),
    ("0012", 12),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("999999999993", None),
    ("#12", None),
    ("m12", None),
    (".5", None),
    ("12.", None),
    (" 12. ", None),
    ("", None),
    ("1 2", None),
    ("１２", None),  # full-width digits are not ASCII digits
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
        got = [r[0] for r in df.select(parse_int("t")).collect()]
        assert got == [e for _, e in INT_CASES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


RATING_CASES = [
    ("4.0", 4.0),
    (" 3.5 ", 3.5),
    ("4.", 4.0),
    ("10", 10.0),
    ("9.1", 9.1),
    ("-1", -1.0),
    ("bad", None),
    ("4,5", None),
    ("NaN", None),
    ("5.0 stars", None),
    ("", None),
    (".5", None),
    ("1e3", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_rating(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in RATING_CASES], "t string")
        got = [r[0] for r in df.select(parse_rating("t")).collect()]
        assert got == [e for _, e in RATING_CASES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


EPOCH_CASES = [
    ("964958400", 964958400),
    (" 1234", 1234),
    ("1234.0", 1234),
    ("1234.9", 1234),
    ("1234.", None),
    ("-1", -1),
    ("1635643800", 1635643800),  # inside the repeated autumn hour of Europe/London
    ("253402300799", 253402300799),
    ("253402300800", None),
    ("-62135596800", -62135596800),
    ("-62135596801", None),
    ("1125646239000", None),  # milliseconds: beyond year 9999
    ("999999999999999", None),
    ("99999999999999999999999", None),
    ("not-a-time", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/Los_Angeles"])
def test_epoch_to_timestamp_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in EPOCH_CASES], "t string")
        got = [r[0] for r in df.select(F.unix_seconds(epoch_to_timestamp("t"))).collect()]
        assert got == [e for _, e in EPOCH_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up titles for the test; they cover the title shapes the rules must handle.
TITLES = [
    ("Paper Kites (1995)", 1995, 1995),
    ("Lighthouse, The (1988)", 1988, 1988),
    ("Platform 9 (2004)", 9, 2004),
    ("2084: Afterglow (1971)", 2084, 1971),
    ("Untitled Project", None, None),
    ("Echo (1999) ", 1999, 1999),
    ("Echo (1999)\t", 1999, 1999),
    ("Echo (1999)\n", 1999, 1999),
    ("Little Canyon (2000-2003)", 2000, None),
    ("Hidden (2001)​", 2001, None),
    ("Hidden (2001) ", 2001, None),
    ("Title (a.k.a. Other) (1999)", 1999, 1999),
    ("Big 99999999999 (2000)", None, 2000),
    ("", None, None),
    (None, None, None),
]


def test_year_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "t string")
    got = df.select(year_first_digits("t"), year_in_parentheses("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(a, b) for _, a, b in TITLES]


def test_cast_movies_keeps_every_row_and_appends_year(spark):
    # Made-up catalogue rows.
    raw = spark.createDataFrame(
        [
            ("1", "Paper Kites (1995)", "Adventure|Animation"),
            ("oops", "Bad Key (2001)", "Drama"),
            ("1", "Paper Kites (1995)", "Adventure|Animation"),
            (" 6 ", "", ""),
        ],
        RAW_MOVIES,
    )
    rows = staging.cast_movies(raw).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Paper Kites (1995)", "Adventure|Animation", 1995),
        (None, "Bad Key (2001)", "Drama", 2001),
        (1, "Paper Kites (1995)", "Adventure|Animation", 1995),
        (6, None, None, None),
    ]
    first = staging.cast_movies(raw, year_rule="first_digits").collect()
    assert first[1]["yearOfRelease"] == 2001


def test_split_genres_keeps_empty_and_repeated_tokens(spark):
    movies = spark.createDataFrame(
        [
            (1, "A", "Adventure|Animation|Children|Comedy|Fantasy", 1995),
            (5, "B", "(no genres listed)", None),
            (6, "C", None, 2010),
            (7, "D", "Drama||Drama|", 1999),
            (8, "E", " drama|Drama", 2000),
        ],
        "movieId int, title string, genres string, yearOfRelease int",
    )
    out = split_genres(movies).collect()
    per_movie = {}
    for r in out:
        per_movie.setdefault(r["movieId"], []).append(r["genre"])
    assert per_movie == {
        1: ["Adventure", "Animation", "Children", "Comedy", "Fantasy"],
        5: ["(no genres listed)"],
        7: ["Drama", "", "Drama", ""],
        8: [" drama", "Drama"],
    }
    assert split_genres(movies).columns == ["movieId", "title", "yearOfRelease", "genre"]


def test_normalise_tag(spark):
    cases = [
        ("slow burn", "slow burn"),
        ("Slow Burn", "slow burn"),
        ("  SLOW \t  BURN\t", "slow burn"),
        ("Über  cool", "über cool"),
        (" spaced out ", "spaced out"),
        ('"visually-appealing", really', '"visually-appealing", really'),
        ("   ", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(normalise_tag("t")).collect()] == [e for _, e in cases]


def _write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_scans_bind_by_position_and_keep_text(spark, tmp_path):
    movies = _write_text(
        str(tmp_path / "movies.csv"),
        'movieId,title,genres\n1,"Lighthouse, The (1988)",Drama\n2,"Say ""Hi"", then go (1990)",Comedy\n'
        "3,Short\n4,Long (2000),Drama,extra,fields\n5, Spaced (2001) ,\n6,,\n",
    )
    rows = [tuple(r) for r in scan_movies_csv(spark, movies).collect()]
    assert rows == [
        ("1", "Lighthouse, The (1988)", "Drama"),
        ("2", 'Say "Hi", then go (1990)', "Comedy"),
        ("3", "Short", None),
        ("4", "Long (2000)", "Drama"),
        ("5", " Spaced (2001) ", None),
        ("6", None, None),
    ]
    # Made-up rating and tag lines, with dirty values on purpose.
    ratings = _write_text(str(tmp_path / "ratings.csv"), "userId,movieId,rating,timestamp\n1,1,4.0,964958400\n2,2,bad,\n")
    assert [tuple(r) for r in scan_ratings_csv(spark, ratings).collect()] == [
        ("1", "1", "4.0", "964958400"),
        ("2", "2", "bad", None),
    ]
    tags = _write_text(
        str(tmp_path / "tags.csv"),
        'userId,movieId,tag,timestamp\n2,1,funny,1445714994\n2,1,"slow, but worth it",1445714996\n3,50,,1445715000\n',
    )
    assert [r["tag"] for r in scan_tags_csv(spark, tags).collect()] == ["funny", "slow, but worth it", None]


def test_missing_path_fails_at_the_read_call(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_movies_csv(spark, str(tmp_path / "absent.csv"))


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up tags holding commas, quotes, tabs, edge white space and Unicode.
    texts = ['slow, but "worth" it', '""', "\ttabbed", " edge ", "emoji 🎬", "naïve", 'a,"b",c']
    df = spark.createDataFrame([("1", "2", t, "3") for t in texts], RAW_TAGS)
    out = str(tmp_path / "round")
    df.coalesce(1).write.options(**csv_writer_options()).csv(out)
    back = [r["tag"] for r in scan_tags_csv(spark, out).collect()]
    assert back == texts


def test_raw_schemas_are_all_text():
    for schema in (RAW_MOVIES, RAW_RATINGS, RAW_TAGS):
        assert {f.dataType.simpleString() for f in schema.fields} == {"string"}


def test_no_test_data_folder_is_named_in_the_library():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "reelhouse")
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    assert "testdata" not in f.read(), name


@pytest.mark.parametrize("dataset,table", [("movies", "raw_movies"), ("ratings", "raw_ratings"), ("tags", "raw_tags")])
def test_quarantine_splits_every_row_once(spark, odd, dataset, table):
    from reelhouse.sources.raw import read_raw_table

    rows = read_raw_table(spark, odd, table)
    passing, failing = staging.split_quarantine(rows, dataset)
    assert passing.count() + failing.count() == rows.count()
    required = {"movies": ["movieId"], "ratings": ["userId", "movieId", "rating", "timestamp"], "tags": ["userId", "movieId", "timestamp"]}
    assert passing.where(" OR ".join(f"`{c}` IS NULL" for c in required[dataset])).count() == 0
    reasons = {r["reason"] for r in failing.select("reason").distinct().collect()}
    assert reasons <= {f"{c} {why}" for c in required[dataset] for why in ("missing", "invalid")}


def test_backslash_escaped_files_read_with_the_escape_option(spark, tmp_path):
    # A made-up file whose quotes are escaped with a backslash.
    path = _write_text(str(tmp_path / "bs.csv"), 'movieId,title,genres\n1,"Say \\"Hi\\", then go (1990)",Comedy\n')
    rows = [tuple(r) for r in scan_movies_csv(spark, path, escape="\\").collect()]
    assert rows == [("1", 'Say "Hi", then go (1990)', "Comedy")]


def test_catalogue_file_gives_the_expected_genre_split(spark, tmp_path):
    from reelhouse.operators import analytics

    # Made-up catalogue: the hand-written rows plus plain movies, 25 distinct ids without "oops".
    lines = [
        "movieId,title,genres",
        "1,Paper Kites (1995),Adventure|Animation|Children|Comedy|Fantasy",
        '2,"Lighthouse, The (1988)",Drama',
        "3,Platform 9 (2004),Thriller|Crime",
        "4,2084: Afterglow (1971),Sci-Fi",
        "5,Untitled Project,(no genres listed)",
        "6,Blank Slate (2010),",
        "7,Echo (1999),Drama||Drama|",
        "oops,Bad Key (2001),Drama",
        "50,Harbour Lights (1995),Crime|Mystery",
    ] + [f"{100 + i},Plain Movie {i} ({1980 + i}),Drama" for i in range(18)]
    path = _write_text(str(tmp_path / "movies.csv"), "\n".join(lines) + "\n")
    movies = staging.cast_movies(scan_movies_csv(spark, path))
    genres = split_genres(movies)
    per_movie = {r["movieId"]: r["n"] for r in genres.groupBy("movieId").count().withColumnRenamed("count", "n").collect()}
    assert per_movie[1] == 5 and per_movie[3] == 2 and per_movie[7] == 4 and 6 not in per_movie
    counts = analytics.row_and_key_counts(genres.where("movieId IS NOT NULL"), "movieId").first()
    # 26 catalogued ids; movie 6 has no genres and so no rows in the split.
    assert counts["num_keys"] == 25
    with_null = analytics.row_and_key_counts(genres, "movieId").first()
    assert with_null["num_keys"] == 26 and with_null["num_rows"] == counts["num_rows"] + 1
    years = {r["movieId"]: r["yearOfRelease"] for r in movies.collect()}
    assert years[1] == 1995 and years[3] == 2004 and years[4] == 1971 and years[5] is None
    empty = analytics.row_and_key_counts(genres.where("false"), "movieId").first()
    assert (empty["num_rows"], empty["num_keys"]) == (0, 0)
