"""The batch run: stage the three datasets, write both exports, then merge the rating changes.

Usage from the command line::

    spark-submit --py-files reelhouse.zip reelhouse/plans/batch.py --movies movies.csv --ratings ratings.csv \\
        --tags tags.csv --changes changes.parquet --out /shared/reelhouse

Later runs merge the rating files that have landed since, then replace the top-ten file::

    spark-submit --py-files reelhouse.zip reelhouse/plans/batch.py --landed /landing/ratings --out /shared/reelhouse

Every step replaces its output, so running twice on the same inputs gives the
same tables and files.  The top-ten file is written before the changes are
merged and never reflects them.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import ranking, staging, upsert
from reelhouse.plans import exports
from reelhouse.schemas import RATINGS
from reelhouse.session import build_session, work_dir
from reelhouse.sources import raw, tables
from reelhouse.streaming import merge


@dataclass(frozen=True)
class BatchOutputs:
    """Where one batch run writes its tables and exports."""

    root: str

    @property
    def movies(self) -> str:
        return f"{self.root}/staged/movies"

    @property
    def ratings(self) -> str:
        return f"{self.root}/staged/ratings"

    @property
    def tags(self) -> str:
        return f"{self.root}/staged/tags"

    @property
    def genres(self) -> str:
        return f"{self.root}/split-movie-genres"

    @property
    def top_movies_csv(self) -> str:
        return f"{self.root}/top10-films-by-avg-rating.csv"

    @property
    def merge_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/merge"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects/ratings"


def run_batch(
    spark: SparkSession,
    raw_movies: DataFrame,
    raw_ratings: DataFrame,
    raw_tags: DataFrame,
    changes: DataFrame | None,
    out_root: str,
    buckets: int = tables.DEFAULT_BUCKETS,
    min_ratings: int = ranking.DEFAULT_MIN_RATINGS,
    limit: int = ranking.DEFAULT_LIMIT,
) -> BatchOutputs:
    """Runs the whole batch over raw frames (CSV scans or tables) and returns the output paths."""
    out = BatchOutputs(out_root.rstrip("/"))
    tables.write_table(staging.cast_movies(raw_movies), out.movies)
    tables.write_bucketed_ratings(staging.cast_ratings(raw_ratings), out.ratings, buckets)
    tables.write_table(staging.cast_tags(raw_tags), out.tags)

    movies = tables.read_movies(spark, out.movies)
    ratings = tables.read_ratings(spark, out.ratings)
    exports.export_genres_parquet(movies, out.genres)
    exports.export_single_csv(
        ranking.top_movies(movies, ratings, min_ratings, limit), out.top_movies_csv, ranking.ranking_order()
    )

    if changes is not None:
        upsert.upsert_ratings(spark, out.ratings, changes)
    return out


def run_incremental(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    min_ratings: int = ranking.DEFAULT_MIN_RATINGS,
    limit: int = ranking.DEFAULT_LIMIT,
) -> BatchOutputs:
    """Merges the rating files that landed since the last run, then replaces the top-ten file.

    Works on the tables of an earlier :func:`run_batch` under ``out_root``.
    Rows without a key are set aside.  Without new files nothing changes.
    """
    out = BatchOutputs(out_root.rstrip("/"))
    merge.merge_available(spark, landing_dir, out.ratings, out.merge_checkpoint, out.rejects)
    top = ranking.top_movies(tables.read_movies(spark, out.movies), tables.read_ratings(spark, out.ratings), min_ratings, limit)
    exports.export_single_csv(top, out.top_movies_csv, ranking.ranking_order())
    return out


def read_change_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A change set delivered as CSV files, typed like the ratings files."""
    return staging.cast_ratings(raw.scan_ratings_csv(spark, path))


def full_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the batch on the raw tables of ``tables_dir``; returns the ratings after the merge."""
    def read(name: str) -> DataFrame:
        return raw.read_raw_table(spark, tables_dir, name)

    out = run_batch(
        spark,
        read("raw_movies"),
        read("raw_ratings"),
        read("raw_tags"),
        read("rating_changes"),
        work_dir(spark, "batch"),
    )
    return tables.read_ratings(spark, out.ratings)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Stage movies, ratings and tags; export; merge changes.")
    parser.add_argument("--movies", help="movie CSV file(s) or folder")
    parser.add_argument("--ratings", help="rating CSV file(s) or folder")
    parser.add_argument("--tags", help="tag CSV file(s) or folder")
    parser.add_argument("--landed", help="only merge new rating files of this folder and replace the top ten")
    changed = parser.add_mutually_exclusive_group()
    changed.add_argument("--changes", help="typed rating changes as Parquet")
    changed.add_argument("--change-files", help="rating changes as CSV file(s) or folder")
    parser.add_argument("--out", required=True, help="shared output folder")
    parser.add_argument("--buckets", type=int, default=tables.DEFAULT_BUCKETS)
    args = parser.parse_args(argv)
    if not args.landed and not (args.movies and args.ratings and args.tags):
        parser.error("--movies, --ratings and --tags are needed without --landed")

    spark = build_session("reelhouse-batch")
    if args.landed:
        run_incremental(spark, args.landed, args.out)
        return
    changes = spark.read.schema(RATINGS).parquet(args.changes) if args.changes else None
    if args.change_files:
        changes = read_change_files(spark, args.change_files)
    run_batch(
        spark,
        raw.scan_movies_csv(spark, args.movies),
        raw.scan_ratings_csv(spark, args.ratings),
        raw.scan_tags_csv(spark, args.tags),
        changes,
        args.out,
        args.buckets,
    )


if __name__ == "__main__":
    main()
