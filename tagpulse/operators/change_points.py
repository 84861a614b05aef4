"""Date the months in which a tag's share of all questions moved to a new level.

A tag's months are cut into runs. Within a run the tag is taken to hold one share of the
site's questions, the run's own mean share; a run costs -2 K ln(K / E) for K questions of
the tag among E of the site, which is low where that one share explains the months well.
Each cut costs as much as the gain that chance alone would seldom bring. Of all ways to
cut, the cheapest holds, found by dynamic programming from the last month backwards; many
tags are worked on at once.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse import schema as S

CUT_COST = 20.0
#: Costs that differ by less are equal, as sums of logarithms are not exact.
_SAME = 1e-7
_TAGS_AT_ONCE = 512


def run_ends(counts: np.ndarray, totals: np.ndarray, cut_cost: float = CUT_COST) -> np.ndarray:
    """For each tag (row) and month, where a run that starts there ends in the cheapest way to cut the rest.

    Of equally cheap ways, that with fewer cuts holds, then that with the earlier first cut.
    """
    tags, months = counts.shape
    own = np.concatenate((np.zeros((tags, 1)), np.cumsum(counts, axis=1)), axis=1)
    site = np.concatenate(([0.0], np.cumsum(totals)))
    # No cut follows the last run, so the end of the series gives one back.
    cost, cuts = np.full((tags, months + 1), -cut_cost), np.full((tags, months + 1), -1)
    ends, row = np.zeros((tags, months), np.int64), np.arange(tags)
    for start in range(months - 1, -1, -1):
        questions = own[:, start + 1:] - own[:, start:start + 1]
        run = -2 * questions * np.log(np.maximum(questions, 1) / (site[start + 1:] - site[start]))
        whole = run + cut_cost + cost[:, start + 1:]
        cheapest = whole <= whole.min(axis=1, keepdims=True) + _SAME
        number = np.where(cheapest, cuts[:, start + 1:] + 1, months)
        best = number.argmin(axis=1)
        cost[:, start], cuts[:, start] = whole[row, best], number[row, best]
        ends[:, start] = start + 1 + best
    return ends


def _levels(tags: np.ndarray, counts: np.ndarray, months: np.ndarray, totals: np.ndarray) -> pd.DataFrame:
    """One row per tag and run, from the tags' dense series."""
    ends = run_ends(counts, totals)
    own = np.concatenate((np.zeros((len(tags), 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
    site = np.concatenate(([0], np.cumsum(totals)))
    row, start, found = np.arange(len(tags)), np.zeros(len(tags), np.int64), []
    while len(row):
        end = ends[row, start]
        questions = own[row, end] - own[row, start]
        found.append(pd.DataFrame({"tag": tags[row], "fromMonth": months[start], "toMonth": months[end - 1],
                                   "questionCount": questions, "share": 100 * questions / (site[end] - site[start])}))
        row, start = row[end < len(months)], end[end < len(months)]
    return pd.concat(found)


def tag_change_points(tag_month: DataFrame) -> DataFrame:
    """Runs of months with a steady share: tag, fromMonth, toMonth, questionCount, share (in percent).

    ``tag_month`` has questionCount once per tag and month; missing months count 0, and
    months without any question are left out. A tag with a steady share has one row.
    """
    asked = tag_month.filter(F.col(S.MONTH).isNotNull() & (F.col(S.QUESTION_COUNT) > 0))
    calendar = asked.groupBy(S.MONTH).agg(F.sum(S.QUESTION_COUNT).alias("n")).orderBy(S.MONTH).collect()
    months = np.array([r[S.MONTH] for r in calendar], object)
    totals = np.array([r["n"] for r in calendar], np.int64)
    place = {month: i for i, month in enumerate(months)}

    def cut(batches):
        for batch in batches:
            for first in range(0, len(batch), _TAGS_AT_ONCE):
                some = batch.iloc[first:first + _TAGS_AT_ONCE]
                counts = np.zeros((len(some), len(months)), np.int64)
                owner = np.repeat(np.arange(len(some)), some["months"].map(len))
                counts[owner, [place[m] for m in np.concatenate(some["months"].to_list())]] = np.concatenate(some["counts"].to_list())
                yield _levels(some[S.TAG].to_numpy(), counts, months, totals)

    series = asked.groupBy(S.TAG).agg(F.collect_list(S.MONTH).alias("months"), F.collect_list(S.QUESTION_COUNT).alias("counts"))
    return series.mapInPandas(cut, "tag string, fromMonth string, toMonth string, questionCount bigint, share double")
