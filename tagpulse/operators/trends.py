"""Popularity trends: gap-filled monthly series, shares and tag leaderboards.

Global quantities (the month range, grand totals) enter plans as scalar
subqueries, so nothing is collected to the driver while a plan is built and no
cross join is needed. A tag's months travel in one map, whose size the calendar
bounds, so a series is filled without a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.percent import pct

DEFAULT_TOP_N = 100

SHARE_RATES = [
    ("questionWithAnswer", S.QUESTION_WITH_ANSWER_COUNT),
    ("questionWithoutAnswer", S.QUESTION_WITHOUT_ANSWER_COUNT),
    ("questionWithAcceptedAnswer", S.QUESTION_WITH_ACCEPTED_ANSWER_COUNT),
]


def _month_range(frame: DataFrame) -> Column:
    """Scalar subquery: struct(lo, hi) of the first and last month in ``frame``."""
    return frame.select(
        F.struct(F.min(S.MONTH).alias("lo"), F.max(S.MONTH).alias("hi"))).scalar()


def _months_between(bounds: Column) -> Column:
    """Array of the first days (dates) of every month from ``bounds.lo`` to ``bounds.hi``."""
    return F.sequence(F.to_date(bounds["lo"]), F.to_date(bounds["hi"]), F.expr("INTERVAL 1 MONTH"))


def _month_text(day: Column) -> Column:
    return day.cast("string")


def month_calendar(frame: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month of ``frame``, gaps included.

    Works on any frame with a ``month`` column (question rows or monthly
    statistics). Empty input gives no rows.
    """
    spark = frame.sparkSession
    days = spark.range(1).select(F.explode(_months_between(_month_range(frame))).alias("_day"))
    return days.select(_month_text(F.col("_day")).alias(S.MONTH))


def _months_by_tag(stats: DataFrame) -> DataFrame:
    """One row per tag: its measures by month (a map) and its questions over all months."""
    month = F.struct(F.col(S.MONTH), F.struct(*S.MEASURES))
    return stats.groupBy(S.TAG).agg(F.map_from_entries(F.collect_list(month)).alias("_by_month"),
                                    F.sum(S.QUESTION_COUNT).alias(S.QUESTION_COUNT))


def _every_month(by_tag: DataFrame, bounds: Column) -> DataFrame:
    """Expand :func:`_months_by_tag` rows to one row per tag and month of the range."""
    idle = F.struct(*[F.lit(0).cast("bigint").alias(m) for m in S.MEASURES])
    months = F.transform("_days", lambda day: F.struct(
        _month_text(day).alias(S.MONTH),
        F.coalesce(F.try_element_at("_by_month", _month_text(day)), idle).alias("_measures")))
    ranged = by_tag.select(S.TAG, "_by_month", _months_between(bounds).alias("_days"))
    return ranged.select(S.TAG, F.inline(months)).select(S.TAG, S.MONTH, "_measures.*")


def fill_month_gaps(stats: DataFrame) -> DataFrame:
    """Give every tag a row for every month of the global range, zeros where idle.

    ``stats`` has one row per tag and month. The range runs from the earliest to the
    latest month over all tags, so a tag also gets zero rows before its first and after
    its last question. Filling twice changes nothing.
    """
    return _every_month(_months_by_tag(stats), _month_range(stats))


def month_shares(stats: DataFrame) -> DataFrame:
    """Each row's share of its month's questions, and its three answer rates.

    ``questions`` = pct(questionCount, total questionCount of the month);
    the rates are pct of the answered, unanswered and accepted counts over the
    row's own questionCount. Zero rows give null rates, and ``questions`` is
    null when the whole month is empty. A month's window holds one row per tag.
    """
    month_total = F.sum(S.QUESTION_COUNT).over(Window.partitionBy(S.MONTH))
    return stats.select(
        S.TAG, S.MONTH,
        pct(F.col(S.QUESTION_COUNT), month_total).alias("questions"),
        *[pct(F.col(c), F.col(S.QUESTION_COUNT)).alias(name) for name, c in SHARE_RATES])


def tag_totals(stats: DataFrame) -> DataFrame:
    """Monthly statistics rolled up to tags, in no particular order."""
    return stats.groupBy(S.TAG).agg(*[F.sum(m).cast("bigint").alias(m) for m in S.MEASURES])


def tag_stats(stats: DataFrame) -> DataFrame:
    """Roll monthly statistics up to tags, most asked first (ties by tag, code-point order)."""
    return tag_totals(stats).orderBy(*_leaderboard_order())


def _leaderboard_order():
    return [F.desc(S.QUESTION_COUNT), F.asc(S.TAG)]


def top_tag_stats(stats_by_tag: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The first ``n`` rows of the tag leaderboard (a top-k, not a full sort)."""
    return stats_by_tag.orderBy(*_leaderboard_order()).limit(n)


def top_tags(stats_by_tag: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Names of the ``n`` most asked-about tags with their 1-based rank.

    A tie at the cut is settled by tag name, so the result is repeatable.
    """
    top = top_tag_stats(stats_by_tag, n)
    # At most n rows reach this window, so its single partition is bounded.
    rank = F.row_number().over(Window.orderBy(*_leaderboard_order()))
    return top.select(rank.cast("int").alias("rank"), S.TAG)


def top_tag_month_stats(stats: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The gap-filled series of the ``n`` most asked-about tags, over the months of all tags.

    The tags are chosen before their months are filled in.
    """
    top = _months_by_tag(stats).orderBy(*_leaderboard_order()).limit(n)
    return _every_month(top, _month_range(stats))


def tag_shares_unordered(stats_by_tag: DataFrame) -> DataFrame:
    """:func:`tag_shares` rows without the final sort, plus ``_order_count``.

    ``_order_count`` is the tag's questionCount, the leaderboard sort key
    (rounded shares can tie where counts do not).
    """
    whole = stats_by_tag.select(F.struct(F.sum(S.QUESTION_COUNT).alias("questions"), F.sum(S.VIEW_COUNT).alias("views"))).scalar()
    return stats_by_tag.select(
        S.TAG,
        pct(F.col(S.QUESTION_COUNT), whole["questions"]).alias("questions"),
        *[pct(F.col(c), F.col(S.QUESTION_COUNT)).alias(name) for name, c in SHARE_RATES],
        pct(F.col(S.VIEW_COUNT), whole["views"]).alias(S.VIEW_COUNT),
        F.col(S.QUESTION_COUNT).alias("_order_count"))


def tag_shares(stats_by_tag: DataFrame) -> DataFrame:
    """Each tag's share of all questions and all views, with its three answer rates.

    Grand totals come from scalar subqueries; rows keep the leaderboard order.
    """
    return (tag_shares_unordered(stats_by_tag)
            .orderBy(F.desc("_order_count"), S.TAG)
            .drop("_order_count"))


def tag_yearly_growth(filled: DataFrame) -> DataFrame:
    """Questions per tag and calendar year, with the change against the previous year.

    Only months that the series has in both years are compared, so a first or last year
    that the data covers in part does not pass for a rise or a fall; ``comparedMonths``
    says how many they are. ``previousCount`` is the previous year's count over them.
    It and the changes are null where nothing can be compared; ``changePct`` is also
    null when ``previousCount`` is 0. ``filled`` is the gap-filled series, so the window
    per tag holds one row per month.
    """
    year_before = F.lag(S.QUESTION_COUNT, 12).over(Window.partitionBy(S.TAG).orderBy(S.MONTH))
    yearly = (filled.select(S.TAG, F.col(S.MONTH).substr(1, 4).alias("year"), S.QUESTION_COUNT, year_before.alias("_before"))
              .groupBy(S.TAG, "year").agg(
                  F.sum(S.QUESTION_COUNT).cast("bigint").alias(S.QUESTION_COUNT),
                  F.count("_before").alias("comparedMonths"),
                  F.sum("_before").cast("bigint").alias("previousCount"),
                  F.sum(F.when(F.col("_before").isNotNull(), F.col(S.QUESTION_COUNT)) - F.col("_before")).alias("change")))
    return yearly.select("*", pct(F.col("change"), F.col("previousCount")).alias("changePct"))


def tag_trend_direction(filled: DataFrame) -> DataFrame:
    """Whether each tag's share of the site's questions grows, shrinks or is stable.

    A least-squares line is laid through the tag's monthly shares (in percent) over the
    gap-filled series; months without any question are left out. ``slopePerYear`` is in
    percentage points, ``errorPerYear`` its standard error; a tag grows or shrinks when
    the slope exceeds two standard errors. With fewer than three months all are null.
    """
    first = _month_range(filled)["lo"]
    total = F.sum(S.QUESTION_COUNT).over(Window.partitionBy(S.MONTH))
    months = F.months_between(F.to_date(S.MONTH), F.to_date(first))
    points = filled.select(S.TAG, months.alias("_x"), (F.lit(100.0) * F.try_divide(S.QUESTION_COUNT, total)).alias("_y")).filter("_y is not null")
    lines = points.groupBy(S.TAG).agg(
        F.collect_list(F.struct("_x", "_y")).alias("_points"), F.regr_slope("_y", "_x").alias("_slope"),
        F.regr_intercept("_y", "_x").alias("_start"), F.regr_sxx("_y", "_x").alias("_spread"))
    misses = F.aggregate("_points", F.lit(0.0), lambda acc, p: acc + F.pow(p["_y"] - F.col("_start") - F.col("_slope") * p["_x"], F.lit(2)))
    enough = F.size("_points") >= 3
    fitted = lines.select(
        S.TAG, F.when(enough, 12 * F.col("_slope")).alias("slopePerYear"),
        F.when(enough, 12 * F.sqrt(misses / (F.size("_points") - 2) / F.col("_spread"))).alias("errorPerYear"))
    slope, error = F.col("slopePerYear"), F.col("errorPerYear")
    return fitted.withColumn("trend", F.when(slope > 2 * error, "growing").when(slope < -2 * error, "shrinking").when(slope.isNotNull(), "stable"))


def tag_lifetimes(stats: DataFrame) -> DataFrame:
    """Each tag's first and last month with questions, active months and total questions.

    Input is monthly statistics (one row per tag and month with questions).
    """
    return stats.groupBy(S.TAG).agg(
        F.min(S.MONTH).alias("firstMonth"),
        F.max(S.MONTH).alias("lastMonth"),
        F.count(F.lit(1)).alias("activeMonths"),
        F.sum(S.QUESTION_COUNT).cast("bigint").alias(S.QUESTION_COUNT))


def new_tags_by_month(stats: DataFrame) -> DataFrame:
    """Number of tags whose first question falls in each month (months with none are absent)."""
    return (tag_lifetimes(stats).groupBy(F.col("firstMonth").alias(S.MONTH))
            .agg(F.count(F.lit(1)).alias("newTags")))


def tag_month_ranks(stats: DataFrame) -> DataFrame:
    """Each tag's 1-based popularity rank within each month it has questions.

    Ranked by questionCount descending, ties by tag. A month's window holds one
    row per tag active that month, so its size is bounded by the tag vocabulary.
    """
    rank = F.row_number().over(Window.partitionBy(S.MONTH).orderBy(F.desc(S.QUESTION_COUNT), F.asc(S.TAG)))
    return stats.select(S.MONTH, S.TAG, rank.cast("int").alias("rank"), S.QUESTION_COUNT)
