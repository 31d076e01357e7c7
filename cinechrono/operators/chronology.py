"""Rating chronology: previous events, gaps, activity spans and yearly figures.

All figures are over *distinct* rating rows: an exact repeat of a row is one
event.  Per-user orders are ``timestamp``, then ``movieId``, then ``rating``
(nulls first), which is total on distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.functions.timeops import floor_days, floor_seconds, time_bucket
from cinechrono.operators.scan import first_rows, ordered_scan


def user_order() -> list[Column]:
    """Time, then movie id, then rating; ascending with nulls first."""
    return [F.col("timestamp"), F.col("movieId"), F.col("rating")]


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.dropDuplicates()


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows whose rating is not null."""
    return ratings.filter(F.col("rating").isNotNull()).dropDuplicates()


def rating_history(ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Each distinct rating with the user's previous time and whole-history figures.

    Adds prev_time, first_time, last_time and n_ratings.  Repeats are removed
    first, with partial aggregation before their shuffle.
    """
    return ordered_scan(
        ratings,
        ["userId"],
        user_order(),
        time_bucket(F.col("timestamp"), cfg.bucket_seconds),
        lags={"prev_time": F.col("timestamp")},
        totals={
            "first_time": ("min", F.col("timestamp")),
            "last_time": ("max", F.col("timestamp")),
            "n_ratings": ("count", F.lit(1)),
        },
        dedup=True,
    )


def rating_lag(ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    h = ordered_scan(
        ratings,
        ["userId"],
        user_order(),
        time_bucket(F.col("timestamp"), cfg.bucket_seconds),
        lags={"prev_time": F.col("timestamp")},
        dedup=True,
    )
    return h.select("userId", "movieId", "rating", "timestamp", "prev_time")


def rating_gaps(ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Gaps between a user's consecutive ratings; the user's first row has none."""
    lagged = rating_lag(ratings, cfg).filter(F.col("prev_time").isNotNull())
    return lagged.select(
        "userId",
        "movieId",
        "timestamp",
        "prev_time",
        (F.col("timestamp") - F.col("prev_time")).alias("gap"),
        floor_days(F.col("prev_time"), F.col("timestamp")).alias("gap_days"),
        floor_seconds(F.col("prev_time"), F.col("timestamp")).alias("gap_seconds"),
    )


def rating_sessions(
    ratings: DataFrame, gap_seconds: int = 1800, cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """A user's rating sessions: runs of consecutive ratings no more than
    ``gap_seconds`` apart; a longer gap, or the user's first rating, starts the
    next session.  Per session: number (1.. per user), first and last time,
    ratings, whole seconds from first to last, and mean of the non-null
    ratings.

    Both passes (previous time, then the running count of starts) are ordered
    scans split by day, so a heavy user never sits in one task; the sessions
    are then aggregated with partial aggregation per (user, session).
    """
    lagged = rating_lag(ratings, cfg)
    gap = floor_seconds(F.col("prev_time"), F.col("timestamp"))
    starts = F.when(F.col("prev_time").isNull() | (gap > F.lit(gap_seconds)), 1).otherwise(0).cast("bigint")
    numbered = ordered_scan(
        lagged.withColumn("starts", starts),
        ["userId"],
        user_order(),
        time_bucket(F.col("timestamp"), cfg.bucket_seconds),
        sums={"session": F.col("starts")},
    )
    per_session = numbered.groupBy("userId", "session").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
    )
    return per_session.select(
        "userId",
        F.col("session").cast("int").alias("session"),
        "start_time",
        "end_time",
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        floor_seconds(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
        "mean_rating",
    )


def rating_chronology(ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    h = rating_history(ratings, cfg)
    return h.select(
        "userId",
        "movieId",
        "timestamp",
        "prev_time",
        floor_days(F.col("prev_time"), F.col("timestamp")).alias("gap_days"),
        "first_time",
        "last_time",
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        floor_days(F.col("first_time"), F.col("last_time")).alias("span_days"),
        F.year("timestamp").alias("year"),
    )


def first_ratings(ratings: DataFrame, n: int = 5) -> DataFrame:
    top = first_rows(distinct_ratings(ratings), ["userId"], user_order(), n, "position")
    return top.select("userId", "position", "movieId", "rating", "timestamp")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: first and last time, count and span (partial aggregation first,
    so a heavy user costs one row per input partition in the shuffle)."""
    per_user = distinct_ratings(ratings).groupBy("userId").agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    return per_user.select(
        "userId",
        "first_time",
        "last_time",
        "n_ratings",
        (F.col("last_time") - F.col("first_time")).alias("span"),
        floor_days(F.col("first_time"), F.col("last_time")).alias("span_days"),
    )


def user_activity_span(ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    h = rating_history(ratings, cfg)
    return h.select(
        "userId",
        "movieId",
        "timestamp",
        "first_time",
        "last_time",
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        floor_days(F.col("first_time"), F.col("timestamp")).alias("days_since_first"),
        floor_days(F.col("timestamp"), F.col("last_time")).alias("days_to_last"),
        F.year("timestamp").alias("year"),
    )


def yearly_ratings(ratings: DataFrame) -> DataFrame:
    return (
        distinct_ratings(ratings)
        .groupBy(F.year("timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def rating_cohorts(valid_ratings: DataFrame) -> DataFrame:
    """Activity and strictness of users by the year they joined and the year of rating.

    ``mean_vs_movie`` is how far ratings lie above their movies' means, so it tells
    strict users from users of worse movies.  Ratings are summed up per user and year
    first; all later steps see a few rows per user."""
    rows = valid_ratings.select("userId", "movieId", F.year("timestamp").alias("year"), "rating")
    means = valid_ratings.groupBy("movieId").agg(F.avg("rating").alias("movie_mean"))
    yearly = rows.join(means, "movieId").groupBy("userId", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.sum(F.col("rating") - F.col("movie_mean")).alias("above"),
    )
    joined = yearly.withColumn("cohort_year", F.min("year").over(Window.partitionBy("userId")))
    cohorts = joined.groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total"), F.sum("above").alias("above")
    )
    # Everyone is active in the year of joining.
    everyone = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("n_users"))).over(Window.partitionBy("cohort_year"))
    return cohorts.select(
        "cohort_year",
        "year",
        "n_users",
        (F.col("n_users") / everyone).alias("share_active"),
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        (F.round(F.col("above") / F.col("n_ratings"), 6) + 0.0).alias("mean_vs_movie"),
    )


def distinct_years(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.year("timestamp").alias("year")).distinct().orderBy("year")


def yearly_peak(ratings: DataFrame) -> DataFrame:
    return yearly_ratings(ratings).agg((F.max("n_ratings") * F.lit(1.3)).cast("double").alias("peak"))


def yearly_running(ratings: DataFrame) -> DataFrame:
    """Yearly figures with running totals; the yearly table has one row per
    calendar year, so its single ordered window is tiny."""
    per_year = (
        distinct_ratings(ratings)
        .groupBy(F.year("timestamp").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.sum("rating").alias("sum_rating"),
            F.count("rating").alias("n_rated"),
        )
    )
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "year",
        "n_ratings",
        "mean_rating",
        F.sum("n_ratings").over(w).alias("cum_ratings"),
        F.try_divide(F.sum("sum_rating").over(w), F.sum("n_rated").over(w)).alias("cum_mean_rating"),
    )


def yearly_histogram(ratings: DataFrame, bins: int = 5) -> DataFrame:
    """Per year, a density histogram of the users' activity spans (in days).

    Each distinct rating contributes its user's span to the rating's year.  The
    rows are first reduced to counts per (user, year) and per (year, span), so
    the histogram itself works on a table of years x distinct spans; a user's
    span comes from its per-year first and last times, with no join.  Bin edges
    are ``lo + i * (hi - lo) / bins``; the last bin is closed; a year whose
    spans are all equal uses ``lo - 0.5 .. lo + 0.5``.
    """
    rows = distinct_ratings(ratings)
    per_user_year = rows.groupBy("userId", F.year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("k"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    # a user has at most one row per calendar year here, so this window is small
    per_user = Window.partitionBy("userId")
    span = floor_days(F.min("first").over(per_user), F.max("last").over(per_user))
    values = (
        per_user_year.select("year", "k", span.alias("span_days"))
        .groupBy("year", "span_days")
        .agg(F.sum("k").alias("k"))
    )
    per_year = Window.partitionBy("year")
    v = values.withColumns(
        {
            "lo0": F.min("span_days").over(per_year).cast("double"),
            "hi0": F.max("span_days").over(per_year).cast("double"),
            "total": F.sum("k").over(per_year),
        }
    )
    same = F.col("lo0") == F.col("hi0")
    v = v.withColumns(
        {
            "lo": F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")),
            "hi": F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")),
        }
    )
    v = v.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    x = F.col("span_days").cast("double")
    above = [F.when(x >= edge_col("lo", "hi", F.lit(i), bins), 1).otherwise(0) for i in range(1, bins)]
    v = v.withColumn("bin", sum(above, F.lit(0)))
    counted = v.groupBy("year", "bin").agg(F.sum("k").alias("count"))
    shape = v.select("year", "lo", "hi", "width", "total").distinct()
    grid = shape.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counted, ["year", "bin"], "left").fillna(0, subset=["count"])
    return out.select(
        "year",
        F.col("bin").cast("int").alias("bin"),
        edge_col("lo", "hi", F.col("bin"), bins).alias("lower"),
        edge_col("lo", "hi", F.col("bin") + 1, bins).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / (F.col("total") * F.col("width"))).alias("density"),
    )


def edge_col(lo: str, hi: str, i: Column, bins: int) -> Column:
    return F.col(lo) + i.cast("double") * (F.col(hi) - F.col(lo)) / F.lit(bins)


def movie_history_all(
    ratings: DataFrame, cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Per movie, every valid rating in time order with the running mean and the
    previous rater's id and running mean (ties by userId as text, then rating)."""
    h = ordered_scan(
        ratings.filter(F.col("rating").isNotNull()),
        ["movieId"],
        [F.col("timestamp"), F.col("userId").cast("string"), F.col("rating")],
        time_bucket(F.col("timestamp"), cfg.bucket_seconds),
        number="ordinal",
        sums={"cum_rating": F.col("rating")},
        prev_sums={"prev_cum_rating": "cum_rating"},
        lags={"prev_userId": F.col("userId")},
        dedup=True,
    )
    return h.select(
        "movieId",
        "userId",
        "timestamp",
        "rating",
        "ordinal",
        (F.col("cum_rating") / F.col("ordinal")).alias("avg_rating_cum"),
        "prev_userId",
        (F.col("prev_cum_rating") / (F.col("ordinal") - 1)).alias("prev_avg_rating"),
        high_rating(F.col("rating"), cfg.min_high_rating).alias("high_rating"),
    )


def high_rating(rating: Column, threshold: float) -> Column:
    return F.when(rating >= F.lit(threshold), 1).otherwise(0).cast("int")


def high_rating_label(ratings: DataFrame, min_high_rating: float = 4.0) -> DataFrame:
    return valid_ratings(ratings).select(
        "userId", "movieId", "timestamp", "rating", high_rating(F.col("rating"), min_high_rating).alias("high_rating")
    )


# Reference SQL (DuckDB dialect) stating the same results over the raw tables;
# the test suite compares each job with it.

_DISTINCT_RATINGS = "WITH r AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings)"
_USER_ORDER = "PARTITION BY userId ORDER BY timestamp, movieId, rating NULLS FIRST"


def _floor_days_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


RATING_LAG_SQL = f"""
{_DISTINCT_RATINGS}
SELECT userId, movieId, rating, timestamp, lag(timestamp) OVER ({_USER_ORDER}) AS prev_time FROM r
"""

RATING_GAPS_SQL = f"""
{_DISTINCT_RATINGS},
l AS (SELECT userId, movieId, timestamp, lag(timestamp) OVER ({_USER_ORDER}) AS prev_time FROM r)
SELECT userId, movieId, timestamp, prev_time, timestamp - prev_time AS gap,
       {_floor_days_sql('prev_time', 'timestamp')} AS gap_days,
       CAST(floor((epoch_us(timestamp) - epoch_us(prev_time)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM l WHERE prev_time IS NOT NULL
"""

def rating_sessions_sql(gap_seconds: int = 1800) -> str:
    return f"""
{_DISTINCT_RATINGS},
l AS (SELECT *, lag(timestamp) OVER ({_USER_ORDER}) AS prev_time FROM r),
f AS (SELECT *, CASE WHEN prev_time IS NULL
                       OR floor((epoch_us(timestamp) - epoch_us(prev_time)) / 1000000.0) > {int(gap_seconds)}
                     THEN 1 ELSE 0 END AS starts FROM l),
s AS (SELECT *, sum(starts) OVER ({_USER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT userId, CAST(session AS INTEGER) AS session, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS n_ratings,
       CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000.0) AS BIGINT) AS duration_seconds,
       avg(rating) AS mean_rating
FROM s GROUP BY userId, session
"""


RATING_SESSIONS_SQL = rating_sessions_sql()

RATING_CHRONOLOGY_SQL = f"""
{_DISTINCT_RATINGS},
l AS (SELECT *, lag(timestamp) OVER ({_USER_ORDER}) AS prev_time,
             min(timestamp) OVER (PARTITION BY userId) AS first_time,
             max(timestamp) OVER (PARTITION BY userId) AS last_time,
             count(*) OVER (PARTITION BY userId) AS n_ratings FROM r)
SELECT userId, movieId, timestamp, prev_time, {_floor_days_sql('prev_time', 'timestamp')} AS gap_days,
       first_time, last_time, n_ratings, {_floor_days_sql('first_time', 'last_time')} AS span_days,
       CAST(year(timestamp) AS INTEGER) AS year
FROM l
"""

FIRST_RATINGS_SQL = f"""
{_DISTINCT_RATINGS},
n AS (SELECT *, row_number() OVER ({_USER_ORDER}) AS position FROM r)
SELECT userId, CAST(position AS INTEGER) AS position, movieId, rating, timestamp FROM n WHERE position <= 5
"""

USER_ACTIVITY_SQL = f"""
{_DISTINCT_RATINGS},
a AS (SELECT userId, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS n_ratings
      FROM r GROUP BY userId)
SELECT userId, first_time, last_time, n_ratings, last_time - first_time AS span,
       {_floor_days_sql('first_time', 'last_time')} AS span_days
FROM a
"""

USER_ACTIVITY_SPAN_SQL = f"""
{_DISTINCT_RATINGS},
a AS (SELECT *, min(timestamp) OVER (PARTITION BY userId) AS first_time,
             max(timestamp) OVER (PARTITION BY userId) AS last_time,
             count(*) OVER (PARTITION BY userId) AS n_ratings FROM r)
SELECT userId, movieId, timestamp, first_time, last_time, n_ratings,
       {_floor_days_sql('first_time', 'timestamp')} AS days_since_first,
       {_floor_days_sql('timestamp', 'last_time')} AS days_to_last,
       CAST(year(timestamp) AS INTEGER) AS year
FROM a
"""

YEARLY_RATINGS_SQL = f"""
{_DISTINCT_RATINGS}
SELECT CAST(year(timestamp) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM r GROUP BY 1
"""

DISTINCT_YEARS_SQL = """
SELECT DISTINCT CAST(year(timestamp) AS INTEGER) AS year FROM ratings ORDER BY year
"""

YEARLY_PEAK_SQL = f"""
{_DISTINCT_RATINGS},
y AS (SELECT year(timestamp) AS year, count(*) AS n FROM r GROUP BY 1)
SELECT max(n) * 1.3 AS peak FROM y
"""

YEARLY_RUNNING_SQL = f"""
{_DISTINCT_RATINGS},
y AS (SELECT CAST(year(timestamp) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS mean_rating,
             sum(rating) AS s, count(rating) AS k FROM r GROUP BY 1)
SELECT year, n_ratings, mean_rating,
       sum(n_ratings) OVER (ORDER BY year) AS cum_ratings,
       sum(s) OVER (ORDER BY year) / nullif(sum(k) OVER (ORDER BY year), 0) AS cum_mean_rating
FROM y
"""

YEARLY_HISTOGRAM_SQL = f"""
{_DISTINCT_RATINGS},
u AS (SELECT userId, {_floor_days_sql('min(timestamp)', 'max(timestamp)')} AS span_days FROM r GROUP BY userId),
v AS (SELECT CAST(year(r.timestamp) AS INTEGER) AS year, CAST(u.span_days AS DOUBLE) AS x FROM r JOIN u USING (userId)),
s AS (SELECT year, min(x) AS lo0, max(x) AS hi0, count(*) AS total FROM v GROUP BY year),
e AS (SELECT year, total,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s),
b AS (SELECT v.year,
             (CASE WHEN x >= lo + 1 * (hi - lo) / 5 THEN 1 ELSE 0 END)
           + (CASE WHEN x >= lo + 2 * (hi - lo) / 5 THEN 1 ELSE 0 END)
           + (CASE WHEN x >= lo + 3 * (hi - lo) / 5 THEN 1 ELSE 0 END)
           + (CASE WHEN x >= lo + 4 * (hi - lo) / 5 THEN 1 ELSE 0 END) AS bin
      FROM v JOIN e USING (year)),
c AS (SELECT year, bin, count(*) AS cnt FROM b GROUP BY year, bin),
g AS (SELECT year, lo, hi, total, CAST(unnest(range(5)) AS INTEGER) AS bin FROM e)
SELECT g.year, g.bin, lo + bin * (hi - lo) / 5 AS lower, lo + (bin + 1) * (hi - lo) / 5 AS upper,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (total * ((hi - lo) / 5)) AS density
FROM g LEFT JOIN c USING (year, bin)
"""

MOVIE_HISTORY_ALL_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT *,
        row_number() OVER w AS ordinal,
        sum(rating) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM r WINDOW w AS (PARTITION BY movieId ORDER BY timestamp, CAST(userId AS VARCHAR), rating)),
m AS (SELECT *, cum / ordinal AS avg_rating_cum FROM n)
SELECT movieId, userId, timestamp, rating, CAST(ordinal AS INTEGER) AS ordinal, avg_rating_cum,
       lag(userId) OVER (PARTITION BY movieId ORDER BY ordinal) AS prev_userId,
       lag(avg_rating_cum) OVER (PARTITION BY movieId ORDER BY ordinal) AS prev_avg_rating,
       CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS high_rating
FROM m
"""

HIGH_RATING_LABEL_SQL = """
SELECT userId, movieId, timestamp, rating, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS high_rating
FROM (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE rating IS NOT NULL)
"""

RATING_COHORTS_SQL = """
WITH clean AS (
  SELECT DISTINCT userId, movieId, rating, timestamp, year(timestamp) AS year
  FROM ratings
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
    AND timestamp >= TIMESTAMP '1995-01-01' AND movieId IN (SELECT movieId FROM movies)
), joined AS (
  SELECT userId, min(year) AS cohort_year FROM clean GROUP BY userId
), sizes AS (
  SELECT cohort_year, count(*) AS everyone FROM joined GROUP BY cohort_year
), means AS (
  SELECT movieId, avg(rating) AS movie_mean FROM clean GROUP BY movieId
)
SELECT cohort_year, year::INTEGER AS year, count(DISTINCT userId) AS n_users,
  count(DISTINCT userId) / any_value(everyone) AS share_active, count(*) AS n_ratings,
  avg(rating) AS mean_rating, round(avg(rating - movie_mean), 6) AS mean_vs_movie
FROM clean JOIN joined USING (userId) JOIN sizes USING (cohort_year) JOIN means USING (movieId)
GROUP BY cohort_year, year
"""
