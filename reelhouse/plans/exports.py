"""Exports: the genre split as Parquet and rankings as a single headed CSV file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reelhouse.functions.text import split_genres
from reelhouse.schemas import MOVIE_GENRES, RANKING
from reelhouse.sources.raw import csv_reader_options
from reelhouse.sources.tables import write_table


def csv_writer_options() -> dict[str, str]:
    """Header line; fields holding commas or quotes are quoted, inner quotes doubled.

    White space is written as it is (the writer would otherwise trim it), so
    reading the file back with :func:`reelhouse.sources.raw.csv_reader_options`
    returns the same text.
    """
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def export_genres_parquet(movies: DataFrame, path: str) -> None:
    """Writes one row per movie and genre token, replacing any earlier export."""
    genres = split_genres(movies).select(*MOVIE_GENRES.fieldNames())
    write_table(genres, path)


def export_single_csv(rows: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Writes ``rows`` as one headed CSV part file, sorted by ``order`` when given.

    The rows are brought into one partition and sorted there, so the file
    order is the sort order by construction.  Only for report-sized results:
    the file is written by a single task.
    """
    single = rows.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.write.mode("overwrite").options(**csv_writer_options()).csv(path)


def read_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a ranking export back with the ranking schema, in file order."""
    return spark.read.schema(RANKING).options(**csv_reader_options()).csv(path)
