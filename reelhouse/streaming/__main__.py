"""Command line for the streaming jobs.

    python -m reelhouse.streaming ingest  --dataset ratings --landing L --out O --checkpoint C
    python -m reelhouse.streaming merge   --landing L --table T --checkpoint C --rejects R
    python -m reelhouse.streaming stats   --landing L --out O --checkpoint C
    python -m reelhouse.streaming top     --landing L --movies M --out O --checkpoint C
    python -m reelhouse.streaming quarantine --landing L --out O --rejects R --checkpoint C
    python -m reelhouse.streaming hourly  --landing L --out O --checkpoint C
    python -m reelhouse.streaming dedupe  --landing L --out O --checkpoint C
    python -m reelhouse.streaming tags    --landing L --out O --checkpoint C
    python -m reelhouse.streaming tagged  --landing L --tags-landing L2 --out O --checkpoint C

Without ``--every`` a job reads every file landed so far and stops (for a
scheduler); with ``--every "5 minutes"`` it keeps running on that trigger.
"""

from __future__ import annotations

import argparse

from reelhouse.session import build_session
from reelhouse.sources import tables
from reelhouse.streaming import ingest, merge, stateful, tagged_ratings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse.streaming")
    parser.add_argument("job", choices=["ingest", "merge", "stats", "top", "hourly", "dedupe", "quarantine", "tags", "tagged"])
    parser.add_argument("--dataset", choices=["movies", "ratings", "tags"], default="ratings")
    parser.add_argument("--landing", required=True, help="folder that receives the CSV files")
    parser.add_argument("--tags-landing", help="folder that receives the tag files to match with ratings")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--table", help="bucketed ratings table to merge into")
    parser.add_argument("--movies", help="staged movies table that the top ten is joined to")
    parser.add_argument("--rejects", help="folder for rows without a key (merge) or that can't be typed (quarantine)")
    parser.add_argument("--checkpoint", required=True, help="shared checkpoint folder of this stream")
    parser.add_argument("--every", help="processing-time trigger, e.g. '5 minutes'")
    parser.add_argument("--max-files", type=int, help="at most this many landed files per micro-batch (ingest, merge)")
    parser.add_argument("--lateness-seconds", type=int, default=86400, help="how late rows may come (hourly, tagged)")
    args = parser.parse_args(argv)

    spark = build_session(f"reelhouse-{args.job}")
    once = args.every is None
    if args.job == "ingest":
        query = ingest.start_ingest(
            spark, args.dataset, args.landing, args.out, args.checkpoint, once, args.every,
            max_files_per_trigger=args.max_files,
        )
    elif args.job == "merge":
        query = merge.start_merge(
            spark, args.landing, args.table, args.checkpoint, args.rejects, once, args.every, args.max_files
        )
    elif args.job == "stats":
        query = stateful.start_movie_rating_stats(spark, args.landing, args.out, args.checkpoint, args.every)
    elif args.job == "hourly":
        query = stateful.start_hourly_rating_counts(
            spark, args.landing, args.out, args.checkpoint, args.lateness_seconds, args.every
        )
    elif args.job == "top":
        movies = tables.read_movies(spark, args.movies)
        query = stateful.start_top_movies(spark, args.landing, movies, args.out, args.checkpoint, every=args.every)
    elif args.job == "quarantine":
        query = stateful.start_quarantine_ratings(
            spark, args.landing, args.out, args.rejects, args.checkpoint, args.every
        )
    elif args.job == "tagged":
        query = tagged_ratings.start_tagged_ratings(
            spark, args.tags_landing, args.landing, args.out, args.checkpoint, lateness_seconds=args.lateness_seconds, every=args.every
        )
    elif args.job == "dedupe":
        query = stateful.start_dedupe_ratings(spark, args.landing, args.out, args.checkpoint, args.every)
    else:
        query = stateful.start_tag_counts(spark, args.landing, args.out, args.checkpoint, args.every)
    stateful.wait(query)


if __name__ == "__main__":
    main()
