"""Every job that has a DuckDB statement returns the same rows as that statement.

Runs on the smallest scale and on the copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_rows, rows_of
from reelhouse.plans import batch, ranking_jobs, report_jobs, staging_jobs, table_jobs

CASES = [
    (staging_jobs.cast_movies, staging_jobs.CAST_MOVIES_SQL),
    (staging_jobs.cast_ratings, staging_jobs.CAST_RATINGS_SQL),
    (staging_jobs.cast_tags, staging_jobs.CAST_TAGS_SQL),
    (staging_jobs.epoch_to_timestamp, staging_jobs.EPOCH_TO_TIMESTAMP_SQL),
    (staging_jobs.year_first_digits, staging_jobs.YEAR_FIRST_DIGITS_SQL),
    (staging_jobs.year_in_parentheses, staging_jobs.YEAR_IN_PARENTHESES_SQL),
    (staging_jobs.year_rule_disagreements, staging_jobs.YEAR_RULE_DISAGREEMENTS_SQL),
    (staging_jobs.staging_quality_report, staging_jobs.STAGING_QUALITY_REPORT_SQL),
    (staging_jobs.quarantine_bad_movies, staging_jobs.QUARANTINE_BAD_MOVIES_SQL),
    (staging_jobs.quarantine_bad_ratings, staging_jobs.QUARANTINE_BAD_RATINGS_SQL),
    (staging_jobs.quarantine_bad_tags, staging_jobs.QUARANTINE_BAD_TAGS_SQL),
    (staging_jobs.stage_movies, staging_jobs.STAGE_MOVIES_SQL),
    (staging_jobs.stage_ratings, staging_jobs.STAGE_RATINGS_SQL),
    (staging_jobs.stage_tags, staging_jobs.STAGE_TAGS_SQL),
    (staging_jobs.stage_ratings_bucketed, staging_jobs.STAGE_RATINGS_BUCKETED_SQL),
    (staging_jobs.stage_ratings_by_movie, staging_jobs.STAGE_RATINGS_BY_MOVIE_SQL),
    (staging_jobs.read_staged_table, staging_jobs.READ_STAGED_TABLE_SQL),
    (ranking_jobs.movie_rating_stats, ranking_jobs.MOVIE_RATING_STATS_SQL),
    (ranking_jobs.min_ratings_filter, ranking_jobs.MIN_RATINGS_FILTER_SQL),
    (ranking_jobs.join_movie_stats, ranking_jobs.JOIN_MOVIE_STATS_SQL),
    (ranking_jobs.round_avg_rating, ranking_jobs.ROUND_AVG_RATING_SQL),
    (ranking_jobs.top_movies_per_genre, ranking_jobs.TOP_MOVIES_PER_GENRE_SQL),
    (ranking_jobs.top_movies_per_year, ranking_jobs.TOP_MOVIES_PER_YEAR_SQL),
    (report_jobs.split_genres, report_jobs.SPLIT_GENRES_SQL),
    (report_jobs.row_and_key_counts, report_jobs.ROW_AND_KEY_COUNTS_SQL),
    (report_jobs.genre_rating_stats, report_jobs.GENRE_RATING_STATS_SQL),
    (report_jobs.user_genre_affinity, report_jobs.USER_GENRE_AFFINITY_SQL),
    (report_jobs.genre_cooccurrence, report_jobs.GENRE_COOCCURRENCE_SQL),
    (report_jobs.movies_per_release_year, report_jobs.MOVIES_PER_RELEASE_YEAR_SQL),
    (report_jobs.rating_value_histogram, report_jobs.RATING_VALUE_HISTOGRAM_SQL),
    (report_jobs.monthly_rating_activity, report_jobs.MONTHLY_RATING_ACTIVITY_SQL),
    (report_jobs.user_rating_activity, report_jobs.USER_RATING_ACTIVITY_SQL),
    (report_jobs.movie_rating_span, report_jobs.MOVIE_RATING_SPAN_SQL),
    (report_jobs.orphan_ratings, report_jobs.ORPHAN_RATINGS_SQL),
    (report_jobs.unrated_movies, report_jobs.UNRATED_MOVIES_SQL),
    (report_jobs.duplicate_movie_ids, report_jobs.DUPLICATE_MOVIE_IDS_SQL),
    (report_jobs.exact_duplicate_ratings, report_jobs.EXACT_DUPLICATE_RATINGS_SQL),
    (report_jobs.latest_rating_per_key, report_jobs.LATEST_RATING_PER_KEY_SQL),
    (report_jobs.movie_tag_counts, report_jobs.MOVIE_TAG_COUNTS_SQL),
    (report_jobs.tag_vocabulary, report_jobs.TAG_VOCABULARY_SQL),
    (report_jobs.arrival_lateness_report, report_jobs.ARRIVAL_LATENESS_REPORT_SQL),
    (report_jobs.tag_genre_profile, report_jobs.TAG_GENRE_PROFILE_SQL),
    (report_jobs.rating_drift_per_movie, report_jobs.RATING_DRIFT_PER_MOVIE_SQL),
    (report_jobs.rating_history, report_jobs.RATING_HISTORY_SQL),
]

ORDERED_CASES = [
    (ranking_jobs.rank_movies, ranking_jobs.RANK_MOVIES_SQL),
    (ranking_jobs.top_movies, ranking_jobs.TOP_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(rows_of(job(spark, tables_dir)), duck_rows(tables_dir, sql))


@pytest.mark.parametrize("job,sql", ORDERED_CASES, ids=[c[0].__name__ for c in ORDERED_CASES])
def test_ordered_job_matches_sql(spark, tables_dir, job, sql):
    actual = rows_of(job(spark, tables_dir))
    expected = duck_rows(tables_dir, sql)
    # The order is defined on (avg_rating, movieId); catalogue rows sharing a
    # movieId may come in either order, so the rows are compared as a multiset.
    assert [(r[5], r[0]) for r in actual] == [(r[5], r[0]) for r in expected]
    assert_same_rows(actual, expected)


TABLE_CASES = [
    (table_jobs.lookup_ratings_by_key, table_jobs.LOOKUP_RATINGS_BY_KEY_SQL),
    (table_jobs.change_set_impact, table_jobs.CHANGE_SET_IMPACT_SQL),
    (table_jobs.movie_ratings_lookup, table_jobs.MOVIE_RATINGS_LOOKUP_SQL),
    (table_jobs.filter_by_movie, table_jobs.FILTER_BY_MOVIE_SQL),
    (table_jobs.filter_ratings_on_date, table_jobs.FILTER_RATINGS_ON_DATE_SQL),
    (table_jobs.export_genres_parquet, table_jobs.EXPORT_GENRES_PARQUET_SQL),
    (table_jobs.rebucket_ratings, table_jobs.REBUCKET_RATINGS_SQL),
    (table_jobs.erase_user_data, table_jobs.ERASE_USER_DATA_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_table_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(rows_of(job(spark, tables_dir)), duck_rows(tables_dir, sql))


MERGE_CASES = [
    (table_jobs.upsert_ratings, table_jobs.UPSERT_RATINGS_SQL),
    (table_jobs.upsert_before_after, table_jobs.UPSERT_BEFORE_AFTER_SQL),
    (batch.full_batch_run, table_jobs.UPSERT_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", MERGE_CASES, ids=[c[0].__name__ for c in MERGE_CASES])
def test_merge_job_matches_sql(spark, sf001, job, sql):
    # The smallest scale holds no conflicting changes; the odd copy does and is
    # covered by the upsert tests, where the merge must fail.
    assert_same_rows(rows_of(job(spark, sf001)), duck_rows(sf001, sql))


@pytest.mark.parametrize(
    "job,sql",
    [(table_jobs.export_ranking_csv, table_jobs.EXPORT_RANKING_CSV_SQL),
     (table_jobs.export_top_movies_csv, table_jobs.EXPORT_TOP_MOVIES_CSV_SQL),
     (table_jobs.ranking_after_upsert, table_jobs.RANKING_AFTER_UPSERT_SQL)],
    ids=["export_ranking_csv", "export_top_movies_csv", "ranking_after_upsert"],
)
def test_ordered_export_matches_sql(spark, sf001, job, sql):
    actual = rows_of(job(spark, sf001))
    expected = duck_rows(sf001, sql)
    assert [(r[5], r[0]) for r in actual] == [(r[5], r[0]) for r in expected]
    assert_same_rows(actual, expected)
