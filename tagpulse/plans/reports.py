"""The trend report job: posts -> fifteen CSV report folders.

Three subjects, computed from canonical question and answer rows:

* popularity - gap-filled monthly statistics per tag, shares, leaderboards,
  and the same for the N most popular tags;
* responsiveness - time to the first and to the accepted answer;
* community - answers per tag and user, answerer and expert counts.

Each report folder holds one headed CSV file with the report's rows in its
order. Shared intermediates (monthly statistics, delays, per-user counts) are
persisted once and released at the end, so the inputs are read and parsed once
per run.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.operators import activity, community, latency, trends
from tagpulse.plans.export import CSV_OPTIONS, path_exists, write_ordered_csv, write_single_csv

log = logging.getLogger(__name__)

def _monthly_order():
    return [F.asc(S.TAG), F.asc(S.MONTH)]


def _leaderboard_order():
    return [F.desc(S.QUESTION_COUNT), F.asc(S.TAG)]


def _delay_order():
    return [F.asc(S.AVG_TIME_MS), F.asc(S.TAG)]


def _user_count_order():
    return [F.desc(S.COUNT_AGG), F.asc(S.TAG)]


def _per_user_order():
    return [F.desc(S.ANSWER_COUNT), F.asc(S.TAG), F.asc_nulls_first(S.A_OWNER)]


# Report folder names, in the order the job writes them.
REPORT_NAMES = [
    "allStatsByTagAndMonth",
    "allStatsByTagAndMonthInPercentage",
    "allStatsByTag",
    "allStatsByTagFromTop",
    "allStatsByTagInPercentage",
    "allStatsByTagAndMonthFromTop",
    "allStatsByTagAndMonthInPercentageFromTop",
    "timeToFirstAnswerByTag",
    "timeToFirstAnswerAverage",
    "timeToAcceptedAnswerByTag",
    "timeToAcceptedAnswerAverage",
    "answerCountByTagAndUserId",
    "answererCountByTag",
    "acceptedAnswerCountByTagUserId",
    "expertCountByTag",
]


def build_reports(questions: DataFrame, answers: DataFrame, top_n: int = trends.DEFAULT_TOP_N,
                  persisted: list | None = None) -> dict[str, tuple[DataFrame, list]]:
    """The fifteen reports as ``name -> (frame, sort order)``.

    Intermediates used by several reports are persisted and appended to
    ``persisted`` (when given) so the caller can release them.
    """
    keep = persisted if persisted is not None else []

    def shared(frame: DataFrame) -> DataFrame:
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(frame)
        return frame

    stats = shared(activity.tag_month_stats(questions))
    filled = shared(trends.fill_month_gaps(stats))
    by_tag = shared(trends.tag_totals(stats))
    top_monthly = shared(trends.top_tag_month_stats(stats, top_n))
    first = shared(latency.time_to_first_answer(questions, answers))
    accepted = shared(latency.time_to_accepted_answer(questions, answers))
    per_user = shared(community.answers_by_tag_user(questions, answers))
    accepted_per_user = shared(community.accepted_answers_by_tag_user(questions, answers))

    return {
        "allStatsByTagAndMonth": (filled, _monthly_order()),
        "allStatsByTagAndMonthInPercentage": (trends.month_shares(filled), _monthly_order()),
        "allStatsByTag": (by_tag, _leaderboard_order()),
        "allStatsByTagFromTop": (trends.top_tag_stats(by_tag, top_n), _leaderboard_order()),
        "allStatsByTagInPercentage": (trends.tag_shares_unordered(by_tag),
                                      [F.desc("_order_count"), F.asc(S.TAG)]),
        "allStatsByTagAndMonthFromTop": (top_monthly, _monthly_order()),
        "allStatsByTagAndMonthInPercentageFromTop": (trends.month_shares(top_monthly), _monthly_order()),
        "timeToFirstAnswerByTag": (latency.delay_by_tag(first), _delay_order()),
        "timeToFirstAnswerAverage": (latency.delay_overall(first), []),
        "timeToAcceptedAnswerByTag": (latency.delay_by_tag(accepted), _delay_order()),
        "timeToAcceptedAnswerAverage": (latency.delay_overall(accepted), []),
        "answerCountByTagAndUserId": (per_user, _per_user_order()),
        "answererCountByTag": (community.users_by_tag(per_user), _user_count_order()),
        "acceptedAnswerCountByTagUserId": (accepted_per_user, _per_user_order()),
        "expertCountByTag": (community.users_by_tag(accepted_per_user), _user_count_order()),
    }


def written_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report, rows`` for existing report folders under ``out_dir``, counted from the files."""
    counts = [
        spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
        .csv(f"{out_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in REPORT_NAMES
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def run_trend_reports(spark: SparkSession, questions: DataFrame, answers: DataFrame, out_dir: str,
                      top_n: int = trends.DEFAULT_TOP_N, overwrite: bool = False,
                      writers: int = 4, single_file: bool = True) -> DataFrame:
    """Write the fifteen report folders under ``out_dir``; return ``report, rows``.

    Row counts are observed while each report is written (no second pass).

    Existing report folders are refused (before anything is written) unless
    ``overwrite`` is set; with it every folder is rewritten whole, so a rerun
    after a stop leaves complete reports. The distinct tag count is logged.
    ``writers`` report writes run at a time. With ``single_file`` off, each
    report is written as ordered part files by many tasks instead of one file.
    """
    out_dir = out_dir.rstrip("/")
    if not overwrite:
        existing = [n for n in REPORT_NAMES if path_exists(spark, f"{out_dir}/{n}")]
        if existing:
            raise FileExistsError(f"report folders already exist: {existing}")
    persisted: list = []
    try:
        reports = build_reports(questions, answers, top_n, persisted)
        # The leaderboard has one row per distinct tag and is already persisted.
        tags = reports["allStatsByTag"][0].count()
        log.info("distinct tags: %d", tags)
        # The writes are independent jobs; submitting them together lets Spark
        # overlap their stages instead of idling while one single-file writer runs.
        write = write_single_csv if single_file else write_ordered_csv
        with ThreadPoolExecutor(max_workers=writers) as pool:
            futures = [pool.submit(write, reports[name][0], f"{out_dir}/{name}",
                                   reports[name][1], overwrite)
                       for name in REPORT_NAMES]
            rows = [future.result() for future in futures]
    finally:
        for frame in persisted:
            frame.unpersist()
    return spark.createDataFrame(list(zip(REPORT_NAMES, rows)), "report string, rows bigint")
