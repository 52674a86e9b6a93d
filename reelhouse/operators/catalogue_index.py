"""Search for movies by title and by what users call them.

The index stores, for each word and movie, what the word adds to the movie's
score (BM25 with k1 = 1.2 and b = 0.75), so a search only adds up stored
numbers.  It is split by word: a search opens the parts of its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import discard_work_dir, materialise, work_dir

_PARTS = 64
#: How many matches of a searched word and a movie one task adds up.
_MATCHES_PER_TASK = 500_000


def words(text: str) -> Column:
    """The runs of letters and decimal digits in a text column, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_PARTS)).cast("int")


def store_index(movies: DataFrame, tags: DataFrame, path: str) -> None:
    """Replaces the index at ``path`` by one of the staged ``movies`` and ``tags``.

    A movie is described by its different titles and by all of its tags,
    repeats counted.  Rows without a movie id, and tags of movies that the
    catalogue lacks, are left out.
    """
    spark = movies.sparkSession
    scratch = work_dir(spark, "catalogue-index")
    listed = movies.where(F.col("movieId").isNotNull())
    ids = listed.select("movieId").distinct()
    texts = listed.select("movieId", "title").distinct().union(tags.select("movieId", "tag").join(ids, "movieId", "left_semi"))
    uses = texts.toDF("movieId", "text").select("movieId", F.explode(words("text")).alias("word"))
    uses.groupBy("movieId", "word").agg(F.count(F.lit(1)).alias("uses")).write.parquet(scratch)
    counted = spark.read.parquet(scratch)

    total = ids.count()
    mean_length = (counted.agg(F.sum("uses")).first()[0] or 0) / max(total, 1)
    lengths = counted.groupBy("movieId").agg(F.sum("uses").alias("length"))
    holders = counted.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (total - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    share = 2.2 * F.col("uses") / (F.col("uses") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length or 1.0))
    (
        counted.join(lengths, "movieId")
        .join(holders, "word")
        .select(_part("word").alias("part"), "word", "movieId", (rarity * share).alias("weight"))
        .repartition("part")
        .sortWithinPartitions("part", "word")
        .write.mode("overwrite")
        .partitionBy("part")
        .parquet(path)
    )
    discard_work_dir(spark, scratch)


def search(spark: SparkSession, path: str, search_texts: DataFrame, top: int = 10) -> DataFrame:
    """``search_text, rank, movieId, score``: the best ``top`` movies for each text, from the index alone.

    ``search_texts`` has one text column.  Case, order and repeats of words
    don't matter.  Movies that share no word with the text never appear.
    The texts are first written under the shared work folder.
    """
    numbered = search_texts.toDF("search_text").distinct().select(
        F.monotonically_increasing_id().alias("text_id"), "search_text", F.array_distinct(words("search_text")).alias("words")
    )
    texts = materialise(spark, numbered, "search-texts")
    asked = texts.select("text_id", F.explode("words").alias("word"))
    # At most as many numbers as the index has parts.
    parts = [row[0] for row in asked.select(_part("word")).distinct().collect()]
    found = spark.read.schema("word string, movieId int, weight double, part int").parquet(path).where(F.col("part").isin(parts))

    # Common words match many movies for many texts.  With the index dealt out by movie, a task
    # finishes the scores of its movies and passes on only the best of them for each text.
    askers = asked.groupBy("word").agg(F.count(F.lit(1)).alias("askers"))
    matches = found.join(askers, "word").agg(F.sum("askers")).first()[0] or 0
    by_movie = found.select("word", "movieId", "weight").repartition(matches // _MATCHES_PER_TASK + 1, "movieId")
    scored = by_movie.join(asked, "word").groupBy("text_id", "movieId").agg(F.round(F.sum("weight"), 6).alias("score"))
    best_first = Window.partitionBy("text_id").orderBy(F.desc("score"), "movieId")
    best = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return best.join(texts, "text_id").select("search_text", "rank", "movieId", "score")
