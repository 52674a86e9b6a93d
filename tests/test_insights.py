"""Jobs on how people rate, against plain recomputations on small made-up rows and on the given tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.operators import analytics, asof, catalogue_index, influence, itemsets, period_raters, rating_shifts, rings, sessions
from reelhouse.plans import insight_jobs
from reelhouse.schemas import MOVIES, RATINGS, TAGS
from table_checks import assert_same_rows, duck_rows, normalise, rows_of

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float):
    return START + dt.timedelta(minutes=minutes)


def links_frame(spark, links):
    return spark.createDataFrame(sorted(links), "userId int, movieId int")


def random_links(seed: int, users: int, movies: int, count: int) -> set[tuple[int, int]]:
    """Made-up likes in which low movie ids are the popular ones."""
    draw = random.Random(seed)
    return {(draw.randrange(users), 1 + int(movies * draw.random() ** 2)) for _ in range(count)}


@pytest.mark.parametrize(
    "job,sql",
    [
        (insight_jobs.tag_rating_asof, insight_jobs.TAG_RATING_ASOF_SQL),
        (insight_jobs.user_rating_sessions, insight_jobs.USER_RATING_SESSIONS_SQL),
        (insight_jobs.rating_cube, insight_jobs.RATING_CUBE_SQL),
        (insight_jobs.catalogue_search, insight_jobs.CATALOGUE_SEARCH_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(rows_of(job(spark, tables_dir)), duck_rows(tables_dir, sql))


def test_tags_see_only_ratings_given_by_then(spark):
    ratings = [
        (1, 7, 2.0, at(0)),
        (1, 7, 4.0, at(10)),
        (1, 7, 3.0, at(10)),  # the same instant: the greater rating counts
        (1, 7, 1.0, at(30)),
        (2, 7, None, at(5)),
        (None, 7, 5.0, at(0)),
        (1, 7, 5.0, None),
    ]
    tags = [
        (1, 7, "early", at(-1)),
        (1, 7, "same time", at(10)),
        (1, 7, "same time", at(10)),
        (1, 7, None, at(29)),
        (2, 7, "no stars", at(6)),
        (None, 7, "nobody", at(40)),
        (1, 7, "undated", None),
    ]
    found = asof.tag_rating_asof(spark.createDataFrame(tags, TAGS), spark.createDataFrame(ratings, RATINGS))
    assert found.columns == ["userId", "movieId", "tag", "timestamp", "rating", "rated_at"]
    expected = Counter(
        {
            ("early", None, None): 1,
            ("same time", 4.0, normalise(at(10))): 2,
            (None, 4.0, normalise(at(10))): 1,
            ("no stars", None, normalise(at(5))): 1,
            ("nobody", None, None): 1,
            ("undated", None, None): 1,
        }
    )
    assert Counter(row[2:3] + row[4:] for row in rows_of(found)) == expected


def test_a_late_rating_joins_two_visits(spark):
    def visits(minutes):
        rows = [(1, m, 4.0, at(minute)) for m, minute in enumerate(minutes)]
        found = sessions.user_rating_sessions(spark.createDataFrame(rows, RATINGS))
        return sorted((row[1], row[2], row[3], row[4]) for row in rows_of(found))

    apart = [0, 20, 55, 70]
    assert [v[2] for v in visits(apart)] == [2, 2]
    assert [v[2] for v in visits(apart + [40])] == [5]
    # A pause of exactly half an hour ends a visit.
    assert [v[2] for v in visits([0, 30, 59.99])] == [1, 2]


def test_visits_deal_out_the_ratings_once(spark):
    rows = [(1, m, 4.0, at(minute)) for m, minute in enumerate([0, 20, 55, 70])]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are shared
    try:
        plan = sessions.user_rating_sessions(spark.createDataFrame(rows, RATINGS))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = {line.split("hashpartitioning")[1] for line in plan.splitlines() if " Exchange hashpartitioning" in line}
    # All ratings and all slots are dealt out once; the other three are of longer visits only.
    assert len(shuffles) <= 5, plan


def test_genre_affinity_counts_ratings_after_they_are_dealt_out(spark):
    movies = spark.createDataFrame([(1, "Made up", "Drama|Comedy", 1990)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0, at(0)), (1, 1, 3.0, at(1))], RATINGS)
    found = analytics.user_genre_affinity(movies, ratings)
    assert sorted(map(tuple, found.collect())) == [(1, "Comedy", 2, 3.5), (1, "Drama", 2, 3.5)]
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = [i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    counted = [i for i, line in enumerate(lines) if "Aggregate(keys=[userId" in line]
    # A plan lists a step's input below it; an adaptive plan is listed twice.
    assert dealt and counted and counted[0] < dealt[0] and counted[-1] < dealt[-1]


def test_empty_ratings_give_no_visits_shifts_or_rings(spark):
    none = spark.createDataFrame([], RATINGS)
    assert sessions.user_rating_sessions(none).count() == 0
    assert rating_shifts.rating_shift_dates(none).count() == 0
    assert rings.rater_rings(none).count() == 0
    assert itemsets.liked_sets(none).count() == 0
    assert influence.movie_influence(none.select("userId", "movieId"), [1]).count() == 0


@pytest.mark.parametrize("share", [0.07, 0.2])
def test_liked_sets_have_exact_counts(spark, share):
    links = random_links(3, users=100, movies=12, count=700) | {(user, 99) for user in range(100)}
    fans = defaultdict(set)
    for user, movie in links:
        fans[movie].add(user)
    expected = {}
    for size in range(3, len(fans) + 1):
        for movies in itertools.combinations(sorted(fans), size):
            users = len(set.intersection(*[fans[m] for m in movies]))
            if users >= round(share * 100):
                expected[movies] = users
    latest = links_frame(spark, links).selectExpr("userId", "movieId", "4.0D AS rating")
    disliked = latest.selectExpr("userId", "movieId + 200 AS movieId", "3.5D AS rating")
    found = itemsets.liked_sets(latest.union(disliked), min_share=share).collect()
    assert {tuple(row.movies): row.num_users for row in found} == expected
    assert len(found) == len(expected) and all(row.num_movies == len(row.movies) for row in found)


def plain_core(links, k):
    while True:
        users, movies = Counter(u for u, _ in links), Counter(m for _, m in links)
        kept = {(u, m) for u, m in links if users[u] >= k and movies[m] >= k}
        if kept == links:
            return links
        links = kept


def test_rings_equal_plain_peeling(spark):
    # Two dense groups that share no member, a sparse surrounding, and a chain that falls apart link by link.
    dense = {(u, m) for u in range(6) for m in range(1, 7) if (u + m) % 6}
    other = {(u + 1000, m + 1000) for u, m in dense}
    chain = {(300 + i + j, 300 + i) for i in range(12) for j in range(3)}
    links = dense | other | chain | random_links(5, 200, 80, 300)
    for k in (3, 5):
        core = plain_core(links, k)
        found = rings.rater_rings(links_frame(spark, links).selectExpr("userId", "movieId", "5.0D AS rating"), k)
        rows = {(r.kind, r.id): (r.ring, r.links) for r in found.collect()}
        expected = Counter([("user", u) for u, _ in core] + [("movie", m) for _, m in core])
        assert {member: links for member, (_, links) in rows.items()} == expected
        for u, m in core:
            assert rows["user", u][0] == rows["movie", m][0]
        for ring in {ring for ring, _ in rows.values()}:
            assert ring == min(i for (kind, i), (r, _) in rows.items() if kind == "movie" and r == ring)
    assert {rows["movie", 1][0], rows["movie", 1001][0]} == {1, 1001}


def test_influence_equals_the_solved_walk(spark):
    links = sorted(random_links(7, 60, 30, 250) | {(900, 900), (901, 900)})
    nodes = sorted({("m", m) for _, m in links} | {("u", u) for u, _ in links})
    place = {node: i for i, node in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for u, m in links:
        step[place["m", m], place["u", u]] = step[place["u", u], place["m", m]] = 1
    step /= step.sum(axis=0)
    start = np.zeros(len(nodes))
    for seed in (1, 2):
        start[place["m", seed]] = 0.5
    solved = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, 0.15 * start)
    # Seed 12345 has no link; seed 1 is given twice.
    found = {r.movieId: r.score for r in influence.movie_influence(links_frame(spark, links), [1, 2, 1, 12345]).collect()}
    expected = {m: solved[i] for (kind, m), i in place.items() if kind == "m" and solved[i] > 0}
    assert found.keys() == expected.keys() and 900 not in found
    for movie, score in expected.items():
        assert found[movie] == pytest.approx(score, rel=0.001)


def plain_shifts(rows, least):
    """Recursive search over single ratings; ``rows`` are (day, rating) of one movie."""
    best = None
    values = [r for _, r in rows]
    spread = sum((v - sum(values) / len(values)) ** 2 for v in values)
    if not rows or max(values) == min(values):
        return []
    for day in sorted({d for d, _ in rows}):
        sides = [[r for d, r in rows if d < day], [r for d, r in rows if d >= day]]
        if min(map(len, sides)) < 5:
            continue
        within = sum(sum((v - sum(side) / len(side)) ** 2 for v in side) for side in sides)
        strength = len(rows) * (spread - within) / spread
        if best is None or strength > best[1] + 1e-9:
            best = (day, strength)
    if best is None or best[1] < least:
        return []
    earlier, later = [r for r in rows if r[0] < best[0]], [r for r in rows if r[0] >= best[0]]
    return [(best[0], round(best[1], 6), len(earlier), len(later))] + plain_shifts(earlier, least) + plain_shifts(later, least)


def test_shifts_equal_a_search_over_single_ratings(spark):
    draw = random.Random(11)
    history = {}
    for movie in range(1, 6):
        # Made-up histories whose mean moves on known days; movie 5 always gets the same stars.
        history[movie] = [
            (day, 3.2 if movie == 5 else draw.choice([1.0, 1.5, 2.0] if 20 <= day < 20 + 5 * movie else [3.5, 4.0, 4.5]))
            for day in range(60)
            for _ in range(draw.randrange(1, 3))
        ]
    rows = [(u, m, r, at(day * 1440 + 7)) for m, h in history.items() for u, (day, r) in enumerate(h)]
    rows += [(1, None, 5.0, at(0)), (1, 1, None, at(0)), (1, 1, 5.0, None)]
    found = rating_shifts.rating_shift_dates(spark.createDataFrame(rows, RATINGS)).collect()
    got = sorted(((r.movieId, (r.shift_date - START.date()).days, round(r.strength, 6), r.num_before, r.num_after)) for r in found)
    assert got == sorted((m, *shift) for m, h in history.items() for shift in plain_shifts(h, 12.0))
    assert {(4, 20), (4, 40)} <= {row[:2] for row in got}
    for row in found:
        earlier = [r for d, r in history[row.movieId] if d < (row.shift_date - START.date()).days][-row.num_before :]
        assert row.mean_before == pytest.approx(sum(earlier) / len(earlier))


def test_a_split_is_found_on_plain_arrays():
    # Made-up history: two ratings a day, one star lower from the 30th day on.
    stars = np.where(np.arange(80) < 30, 4.0, 3.0)
    days = {"n": np.full(80, 2.0), "total": 2 * stars, "within": np.zeros(80), "low": stars, "high": stars}
    assert rating_shifts.strongest_split(days, 5) == (30, pytest.approx(160))
    assert rating_shifts.strongest_split({name: values[:30] for name, values in days.items()}, 5) is None


def test_raters_of_any_period_from_the_stored_summary(spark, tmp_path):
    draw = random.Random(2)
    days = {day: {draw.randrange(400) for _ in range(draw.randrange(20))} for day in range(-40, 9000, 7)}
    rows = [(user, 1, 3.0, START + dt.timedelta(days=day)) for day, users in days.items() for user in users]
    path = str(tmp_path / "raters")
    period_raters.store_rater_summary(spark.createDataFrame(rows + rows[:50], RATINGS), path)
    periods = [(a, a + draw.randrange(3000)) for a in (draw.randrange(-60, 8000) for _ in range(60))]
    periods += [(-20000, -10000), (-20000, 30000), (0, 0), (7, 7), (7, 8)]
    asked = [tuple(START.date() + dt.timedelta(days=d) for d in period) for period in periods]
    found = period_raters.raters_in_periods(spark, path, spark.createDataFrame(asked + asked[:3], "a date, b date")).collect()
    estimates = {(r.first_day, r.last_day): r.approx_users for r in found}
    assert len(found) == len(set(asked))
    for (a, b), key in zip(periods, asked):
        exact = len(set().union(*[users for day, users in days.items() if a <= day <= b]))
        assert abs(estimates[key] - exact) <= max(2, 0.03 * exact)


def test_search_reads_only_the_parts_of_its_words(spark, tmp_path):
    movies = [(1, "Paper Kites (1995)", None, 1995), (2, "Kites of Paper", None, None), (2, "Kites of Paper", None, None), (3, None, None, None)]
    tags = [(1, 3, "paper! PAPER", None), (1, 4, "paper", None), (1, None, "paper", None), (2, 1, None, None)]
    path = str(tmp_path / "index")
    catalogue_index.store_index(spark.createDataFrame(movies, MOVIES), spark.createDataFrame(tags, TAGS), path)

    def best(*texts):
        found = catalogue_index.search(spark, path, spark.createDataFrame([(t,) for t in texts], "t string"))
        return {(r.search_text, r["rank"]): (r.movieId, r.score) for r in found.collect()}

    found = best("kites", "KITES  kites!", "nothing like it", None, "")
    assert [found["kites", rank][0] for rank in (1, 2)] == [1, 2]
    assert found["kites", 1][1] == found["kites", 2][1] and found["kites", 1] == found["KITES  kites!", 1] and len(found) == 4
    assert best("paper")["paper", 1][0] == 3
    # Files of other words are spoilt, and the search doesn't notice.
    part = spark.read.parquet(path).where("word = 'paper'").first().part
    for file in (tmp_path / "index").glob("part=*/*.parquet"):
        if file.parent.name != f"part={part}":
            file.write_bytes(b"spoilt")
    assert best("paper")["paper", 1][0] == 3


def test_search_finishes_each_movies_scores_in_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalogue_index, "_MATCHES_PER_TASK", 2)
    movies = [(i, "Paper Kites" if i % 2 else "Kites", None, None) for i in range(1, 13)] + [(1, "Paper Kites", None, None)]
    path = str(tmp_path / "index")
    catalogue_index.store_index(spark.createDataFrame(movies, MOVIES), spark.createDataFrame([], TAGS), path)
    texts = [("paper kites",), ("kites",), ("kites",), (None,)]
    found = catalogue_index.search(spark, path, spark.createDataFrame(texts, "t string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("hashpartitioning")[1] for line in plan.splitlines() if "hashpartitioning" in line]
    # "kites" matches 12 movies for two texts and "paper" 6 for one: 30 matches, dealt out by movie alone.
    assert any(re.match(r"\(movieId#\d+, 16\)", keys) for keys in dealt), plan
    assert not any("movieId" in keys and "text_id" in keys for keys in dealt), plan
    ranked = defaultdict(list)
    for row in sorted(found.collect(), key=lambda r: r["rank"]):
        ranked[row.search_text].append(row.movieId)
    assert ranked == {"paper kites": [1, 3, 5, 7, 9, 11, 2, 4, 6, 8], "kites": [2, 4, 6, 8, 10, 12, 1, 3, 5, 7]}
