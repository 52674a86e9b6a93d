"""Catalogue ids that probably mean the same film: nearly equal titles of one release year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normalise_tag
from reelhouse.functions.years import PARENTHESISED_YEAR_PATTERN


def title_name(title: Column | str) -> Column:
    """A title without its closing year, in small letters and with single spaces."""
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(normalise_tag(F.regexp_replace(title, PARENTHESISED_YEAR_PATTERN, "")), F.lit(""))


def likely_duplicate_movies(movies: DataFrame, max_edits: int = 2) -> DataFrame:
    """``yearOfRelease, movie_a, movie_b, edits``: ids with names of one year at most ``max_edits`` apart.

    Cut into ``max_edits + 1`` pieces, a name keeps at least one piece whole
    under so many edits, and moves it by no more places.  So names are joined
    on a piece, its place and the cut name's length, and only pairs that share
    one are compared.  The cut name is the shorter of the two.

    Names are compared once, however many ids bear them.  Each has dozens of
    pieces, which Spark's size estimates don't foresee; the joins are therefore
    told to shuffle instead of collecting one side for a broadcast.
    """
    bearers = (
        movies.where(F.col("movieId").isNotNull() & F.col("yearOfRelease").isNotNull())
        .select("yearOfRelease", "movieId", title_name("title").alias("name"))
        .distinct()
    )
    names = bearers.select("yearOfRelease", "name").distinct().withColumn("length", F.char_length("name"))
    pieces = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")
    start = F.floor(F.col("cut_length") * F.col("piece") / (max_edits + 1)).cast("int")
    size = F.floor(F.col("cut_length") * (F.col("piece") + 1) / (max_edits + 1)).cast("int") - start

    cut = (
        names.select("yearOfRelease", "name", F.col("length").alias("cut_length"), pieces)
        .withColumn("text", F.substring("name", start + 1, size))
    )
    lengths = F.sequence(F.greatest(F.col("length") - max_edits, F.lit(0)), F.col("length"))
    places = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("moved")
    probes = (
        names.select("yearOfRelease", "name", "length", F.explode(lengths).alias("cut_length"))
        .select("*", pieces)
        .select("*", places)
        .where((start + F.col("moved") >= 0) & (start + F.col("moved") + size <= F.col("length")))
        .select("yearOfRelease", F.col("name").alias("other_name"), "length", "cut_length", "piece",
                F.substring("name", start + F.col("moved") + 1, size).alias("text"))
        .distinct()
    )
    near = (
        cut.join(probes.hint("merge"), ["yearOfRelease", "cut_length", "piece", "text"])
        # Of two names of one length, both are cut; one way is enough.
        .where((F.col("cut_length") < F.col("length")) | (F.col("name") < F.col("other_name")))
        .withColumn("edits", F.levenshtein("name", "other_name", max_edits))
        .where(F.col("edits") >= 0)
        .select("yearOfRelease", "name", "other_name", "edits")
        .distinct()
    )
    same = names.select("yearOfRelease", "name", F.col("name").alias("other_name"), F.lit(0).alias("edits"))
    others = bearers.select("yearOfRelease", F.col("movieId").alias("other"), F.col("name").alias("other_name"))
    return (
        near.unionByName(same)
        .join(bearers.hint("merge"), ["yearOfRelease", "name"])
        .join(others.hint("merge"), ["yearOfRelease", "other_name"])
        .where((F.col("movieId") < F.col("other")) | ((F.col("edits") > 0) & (F.col("movieId") != F.col("other"))))
        .groupBy("yearOfRelease", F.least("movieId", "other").alias("movie_a"), F.greatest("movieId", "other").alias("movie_b"))
        .agg(F.min("edits").alias("edits"))
    )
