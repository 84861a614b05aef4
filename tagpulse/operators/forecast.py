"""Forecast of each tag's monthly questions, tested on the last known year.

A tag's level is its mean over the latest 12 months, moved on by a part of its change
against the 12 months before, as far as that is more than chance. A month's expected questions are this level times the
season: the calendar month's share in the site's questions over all whole years so far.
The season is taken from the whole site, as a single tag has too few questions for one.

The same method first predicts the last known year from the months before it, which shows
how far to trust the forecast, and then the coming year from all months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S

#: How much of a year's lasting change is expected to come again.
DAMPING = 0.5
#: Changes up to so many standard errors of the two years' counts are put down to chance.
CHANCE = 2.0
#: Phase, and how many months before the end of the series it forgets.
PHASES = (("test", 12), ("forecast", 0))


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def _seasons(numbered: DataFrame) -> DataFrame:
    """One row: the site's first and last month, and for each phase the factors of its 12 months."""
    months = numbered.groupBy("_month").agg(F.sum(S.QUESTION_COUNT).alias("_n"))
    site = months.agg(F.min("_month").alias("lo"), F.max("_month").alias("hi"), F.collect_list(F.struct("_month", "_n")).alias("_months"))

    def factors(forgotten: int) -> Column:
        end = F.col("hi") - forgotten
        begin = end - 12 * F.floor((end - F.col("lo") + 1) / 12)
        whole = F.filter("_months", lambda m: (m["_month"] > begin) & (m["_month"] <= end))
        total = lambda some: F.aggregate(some, F.lit(0).cast("bigint"), lambda n, m: n + m["_n"])
        of_month = lambda ahead: total(F.filter(whole, lambda m: F.pmod(m["_month"] - end - ahead, F.lit(12)) == 0))
        return F.transform(F.sequence(F.lit(1), F.lit(12)), lambda ahead: F.coalesce(F.try_divide(12.0 * of_month(ahead), total(whole)), F.lit(1.0)))

    return site.select("lo", "hi", *[factors(forgotten).alias(name) for name, forgotten in PHASES])


def tag_forecast(stats: DataFrame) -> DataFrame:
    """tag, month, phase, questionCount and predicted: 12 months of test and 12 of forecast per tag.

    ``stats`` has one row per tag and month with questions; months between count 0.
    ``questionCount`` is null in the forecast. A series of 12 months or fewer gives no rows.
    """
    numbered = stats.select(S.TAG, S.QUESTION_COUNT, _month_number(F.to_date(S.MONTH)).alias("_month"))
    site = _seasons(numbered).select(F.struct("*")).scalar()
    dated = numbered.withColumn("_site", site).withColumn("_age", F.col("_site.hi") - F.col("_month"))
    in_year = lambda n: F.sum(F.when(F.floor(F.col("_age") / 12) == n, F.col(S.QUESTION_COUNT)).otherwise(0))
    last_year = F.when(F.col("_age") < 12, F.struct("_month", S.QUESTION_COUNT))
    tags = dated.groupBy(S.TAG).agg(F.first("_site").alias("_site"), F.array(*map(in_year, range(3))).alias("_years"),
                                    F.map_from_entries(F.collect_list(last_year)).alias("_asked"))

    phases = F.array(*[F.struct(F.lit(name).alias("phase"), (F.col("_site.hi") - forgotten).alias("_end"), F.col(f"_site.{name}").alias("_season"),
                                F.get("_years", F.lit(forgotten // 12)).alias("_recent"), F.get("_years", F.lit(forgotten // 12 + 1)).alias("_before"))
                       for name, forgotten in PHASES])
    each = tags.filter("_site.hi - _site.lo >= 12").select(S.TAG, "_asked", "_site.lo", F.inline(phases))
    known = F.col("_end") - F.col("lo") + 1
    change = F.col("_recent") - F.col("_before")
    lasting = F.signum(change) * F.greatest(F.lit(0.0), F.abs(change) - CHANCE * F.sqrt(F.col("_recent") + F.col("_before")))
    # Without a whole year before the latest one, no change is known.
    level = F.when(known >= 24, F.greatest(F.lit(0.0), F.col("_recent") + DAMPING * lasting) / 12).otherwise(F.col("_recent") / F.least(F.lit(12), known))
    months = each.select(S.TAG, "phase", "_asked", "_end", level.alias("_level"), F.posexplode("_season").alias("_ahead", "_factor"))
    number = F.col("_end") + F.col("_ahead") + 1
    asked = F.when(F.col("phase") == "test", F.coalesce(F.try_element_at("_asked", number), F.lit(0)))
    month = F.make_date(F.floor((number - 1) / 12).cast("int"), F.pmod(number - 1, F.lit(12)) + 1, F.lit(1))
    return months.select(S.TAG, month.cast("string").alias(S.MONTH), "phase", asked.cast("bigint").alias(S.QUESTION_COUNT),
                         (F.col("_level") * F.col("_factor")).alias("predicted"))
