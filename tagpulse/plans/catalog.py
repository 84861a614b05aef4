"""Every analysis as a function ``f(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of parquet tables: ``question_posts`` and
``answer_posts`` (posts already loaded as typed rows) and ``post_xml`` (a raw
posts dump, one line per row in a ``value`` column). Each function reads only
the tables it needs and returns a lazy DataFrame; nothing runs until an action.
Functions that write (jobs, exports) write under the session's shared
checkpoint folder and return what they wrote.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.time import epoch_millis
from tagpulse.operators import activity, community, forecast, latency, quality, related, trends
from tagpulse.operators.answerer_moves import answerer_moves as _answerer_moves
from tagpulse.operators.answerer_rank import answerer_rank as _answerer_rank, helps
from tagpulse.operators.change_points import tag_change_points as _tag_change_points
from tagpulse.operators.revisions import published_figure_revisions as _published_figure_revisions
from tagpulse.operators.tag_spellings import tag_spelling_losses as _tag_spelling_losses
from tagpulse.plans.answerer_summaries import answerers_in_periods, take_answers
from tagpulse.plans.delivery_refresh import take_deliveries
from tagpulse.plans.export import read_csv, write_single_csv
from tagpulse.plans.ingest_job import ingest_dump
from tagpulse.plans.question_history import take_into_history
from tagpulse.plans.reports import run_trend_reports
from tagpulse.session import scratch_path
from tagpulse.sources import dump
from tagpulse.sources.tables import (answers_from_posts, question_tag_rows as _question_tag_rows,
                                     questions_from_posts, read_table)
from tagpulse.streaming.ingest import read_ingested_table, read_line_stream, start_dump_ingest
from tagpulse.streaming.stats import current_tag_month_stats, start_tag_month_stats


# Inputs ---------------------------------------------------------------------

def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions_from_posts(read_table(spark, data_dir, "question_posts"))


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers_from_posts(read_table(spark, data_dir, "answer_posts"))


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_xml")


def _posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "question_posts"), read_table(spark, data_dir, "answer_posts")


def question_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded questions as one row per question and tag, with month and epoch ms."""
    return _question_tag_rows(read_table(spark, data_dir, "question_posts"))


# Activity -------------------------------------------------------------------

def views_by_tag(spark, data_dir):
    """Total views of the questions in each tag."""
    return activity.views_by_tag(_questions(spark, data_dir))


def views_by_tag_month(spark, data_dir):
    """Total views per tag and month asked."""
    return activity.views_by_tag_month(_questions(spark, data_dir))


def questions_by_tag(spark, data_dir):
    """Questions per tag."""
    return activity.questions_by_tag(_questions(spark, data_dir))


def questions_by_tag_month(spark, data_dir):
    """Questions per tag and month."""
    return activity.questions_by_tag_month(_questions(spark, data_dir))


def tag_uses_by_month(spark, data_dir):
    """Question-tag uses per month."""
    return activity.tag_uses_by_month(_questions(spark, data_dir))


def answers_by_tag(spark, data_dir):
    """Declared answers per tag."""
    return activity.answers_by_tag(_questions(spark, data_dir))


def accepted_answers_by_tag(spark, data_dir):
    """Questions with an accepted answer per tag."""
    return activity.accepted_answers_by_tag(_questions(spark, data_dir))


def avg_answers_by_tag(spark, data_dir):
    """Mean declared answers per question in each tag."""
    return activity.avg_answers_by_tag(_questions(spark, data_dir))


def answers_by_tag_month(spark, data_dir):
    """Questions and declared answers per tag and month."""
    return activity.answers_by_tag_month(_questions(spark, data_dir))


def answered_by_tag_month(spark, data_dir):
    """Answered questions per tag and month."""
    return activity.answered_by_tag_month(_questions(spark, data_dir))


def tag_month_stats(spark, data_dir):
    """The six question measures per tag and month."""
    return activity.tag_month_stats(_questions(spark, data_dir))


def tag_count(spark, data_dir):
    """Number of distinct tags."""
    return activity.tag_count(_questions(spark, data_dir))


# Trends ---------------------------------------------------------------------

def month_calendar(spark, data_dir):
    """Every month from the first to the last month with questions."""
    return trends.month_calendar(_questions(spark, data_dir))


def tag_month_stats_filled(spark, data_dir):
    """Gap-filled monthly series for every tag."""
    return trends.fill_month_gaps(activity.tag_month_stats(_questions(spark, data_dir)))


def tag_month_shares(spark, data_dir):
    """Monthly shares and answer rates over the gap-filled series."""
    return trends.month_shares(tag_month_stats_filled(spark, data_dir))


def tag_stats(spark, data_dir):
    """All tags ranked by popularity, with the six measures."""
    return trends.tag_stats(activity.tag_month_stats(_questions(spark, data_dir)))


def top_tags(spark, data_dir, n: int = trends.DEFAULT_TOP_N):
    """The N most asked-about tags with their rank."""
    return trends.top_tags(tag_stats(spark, data_dir), n)


def top_tag_stats(spark, data_dir, n: int = trends.DEFAULT_TOP_N):
    """The totals of the N most popular tags."""
    return trends.top_tag_stats(tag_stats(spark, data_dir), n)


def top_tag_month_stats(spark, data_dir, n: int = trends.DEFAULT_TOP_N):
    """The gap-filled monthly series of the N most popular tags."""
    return trends.top_tag_month_stats(activity.tag_month_stats(_questions(spark, data_dir)), n)


def top_tag_month_shares(spark, data_dir, n: int = trends.DEFAULT_TOP_N):
    """Monthly shares of the N most popular tags, month totals over those tags."""
    return trends.month_shares(top_tag_month_stats(spark, data_dir, n))


def tag_shares(spark, data_dir):
    """Each tag's share of all questions and views, with its answer rates."""
    return trends.tag_shares(tag_stats(spark, data_dir))


# Latency --------------------------------------------------------------------

def time_to_first_answer(spark, data_dir):
    """Delay to the earliest answer per question and tag."""
    return latency.time_to_first_answer(_questions(spark, data_dir), _answers(spark, data_dir))


def time_to_accepted_answer(spark, data_dir):
    """Delay to the accepted answer per question and tag."""
    return latency.time_to_accepted_answer(_questions(spark, data_dir), _answers(spark, data_dir))


def answer_delay_text(spark, data_dir):
    """First-answer delays spelled in words."""
    return latency.delay_text(time_to_first_answer(spark, data_dir))


def first_answer_time_by_tag(spark, data_dir):
    """Mean and shortest first-answer delay per tag."""
    return latency.delay_by_tag(time_to_first_answer(spark, data_dir))


def first_answer_time_overall(spark, data_dir):
    """Mean first-answer delay over the site."""
    return latency.delay_overall(time_to_first_answer(spark, data_dir))


def accepted_answer_time_by_tag(spark, data_dir):
    """Mean and shortest accepted-answer delay per tag."""
    return latency.delay_by_tag(time_to_accepted_answer(spark, data_dir))


def accepted_answer_time_overall(spark, data_dir):
    """Mean accepted-answer delay over the site."""
    return latency.delay_overall(time_to_accepted_answer(spark, data_dir))


def first_answer_time_by_tag_month(spark, data_dir):
    """First-answer delay per tag and month asked."""
    questions = _questions(spark, data_dir)
    return latency.delay_by_tag_month(
        latency.time_to_first_answer(questions, _answers(spark, data_dir)), questions)


def accepted_answer_time_by_tag_month(spark, data_dir):
    """Accepted-answer delay per tag and month asked."""
    questions = _questions(spark, data_dir)
    return latency.delay_by_tag_month(
        latency.time_to_accepted_answer(questions, _answers(spark, data_dir)), questions)


def first_answer_time_percentiles(spark, data_dir):
    """Exact median and 90th percentile of the first-answer delay per tag."""
    return latency.delay_percentiles(time_to_first_answer(spark, data_dir))


def approx_first_answer_time_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of the first-answer delay per tag."""
    return latency.approx_delay_quantiles(time_to_first_answer(spark, data_dir))


# Community ------------------------------------------------------------------

def _answers_by_tag_user(spark, data_dir):
    return community.answers_by_tag_user(_questions(spark, data_dir), _answers(spark, data_dir))


def _accepted_by_tag_user(spark, data_dir):
    return community.accepted_answers_by_tag_user(_questions(spark, data_dir), _answers(spark, data_dir))


def answers_by_tag_user(spark, data_dir):
    """Answers per tag and known user."""
    return community.most_active_first(_answers_by_tag_user(spark, data_dir))


def answerers_by_tag(spark, data_dir):
    """Distinct known answerers per tag."""
    return community.users_by_tag(_answers_by_tag_user(spark, data_dir))


def accepted_answers_by_tag_user(spark, data_dir):
    """Accepted answers per tag and user (anonymous grouped as null)."""
    return community.most_active_first(_accepted_by_tag_user(spark, data_dir))


def experts_by_tag(spark, data_dir):
    """Known users with at least one accepted answer, per tag."""
    return community.users_by_tag(_accepted_by_tag_user(spark, data_dir))


def top_answerers_by_tag(spark, data_dir, k: int = community.DEFAULT_K):
    """The k most active answerers in each tag."""
    return community.top_users_by_tag(_answers_by_tag_user(spark, data_dir), k)


def top_experts_by_tag(spark, data_dir, k: int = community.DEFAULT_K):
    """The k users with the most accepted answers in each tag."""
    return community.top_users_by_tag(_accepted_by_tag_user(spark, data_dir), k)


def approx_answerers_by_tag(spark, data_dir):
    """Estimated distinct known answerers per tag."""
    return community.approx_answerers_by_tag(_questions(spark, data_dir), _answers(spark, data_dir))


# Data quality ---------------------------------------------------------------

def orphan_answers(spark, data_dir):
    """Answers whose question is not loaded."""
    return quality.orphan_answers(*_posts(spark, data_dir))


def accepted_answer_check(spark, data_dir):
    """Accepted ids that point at no answer or at another question's answer."""
    return quality.accepted_answer_check(*_posts(spark, data_dir))


def answer_count_mismatch(spark, data_dir):
    """Declared answer counts that differ from the answers present."""
    return quality.answer_count_mismatch(*_posts(spark, data_dir))


def answers_before_question(spark, data_dir):
    """Answers dated before their question."""
    return quality.answers_before_question(*_posts(spark, data_dir))


def repeated_post_rows(spark, data_dir):
    """Post ids loaded more than once, and whether the copies agree."""
    return quality.repeated_post_rows(*_posts(spark, data_dir))


def question_post_upsert(spark, data_dir):
    """One current row per question after merging re-delivered rows."""
    return quality.upsert_questions(None, read_table(spark, data_dir, "question_posts"))


# Dump ingest ----------------------------------------------------------------

def post_row_lines(spark, data_dir):
    """Dump lines that hold a post row."""
    return dump.post_row_lines(_dump_lines(spark, data_dir))


def ingest_questions(spark, data_dir):
    """Question rows parsed from the dump."""
    return dump.ingest_questions(_dump_lines(spark, data_dir))


def ingest_answers(spark, data_dir):
    """Answer rows parsed from the dump."""
    return dump.ingest_answers(_dump_lines(spark, data_dir))


def rejected_rows(spark, data_dir):
    """Dump row lines that cannot be read as a question or an answer."""
    return dump.rejected_rows(_dump_lines(spark, data_dir))


def dump_validation_summary(spark, data_dir):
    """Dump line counts per disposition."""
    return dump.validation_summary(dump.classify_lines(_dump_lines(spark, data_dir)))


def dump_tag_month_stats(spark, data_dir):
    """The six measures per tag and month, straight from the dump."""
    return activity.tag_month_stats(dump.ingest_questions(_dump_lines(spark, data_dir)))


# Jobs and exports -------------------------------------------------------------

def ingest_dump_tables(spark, data_dir):
    """Parse the dump once into question, answer and reject tables; rows written per table."""
    return ingest_dump(spark, _dump_lines(spark, data_dir), scratch_path(spark, "ingest"))


def _take_in(spark, data_dir, start):
    """Stream the whole dump table through the query that ``start`` makes of (lines, checkpoint)."""
    # A pattern, as a stream cannot start from the plain path of a single file.
    lines = read_line_stream(spark, f"{data_dir.rstrip('/')}/{{post_xml.parquet}}", "parquet")
    start(lines, scratch_path(spark, "stream-checkpoint")).awaitTermination()


def streaming_ingest_dump(spark, data_dir):
    """The question table that a stream over the dump keeps, beside answers and rejected lines."""
    tables = scratch_path(spark, "stream-tables")
    _take_in(spark, data_dir, lambda lines, checkpoint: start_dump_ingest(lines, tables, checkpoint))
    return read_ingested_table(spark, tables, "questions")


def streaming_tag_month_stats(spark, data_dir):
    """The monthly tag statistics that a stream over the dump keeps."""
    table = scratch_path(spark, "stream-stats")
    _take_in(spark, data_dir, lambda lines, checkpoint: start_tag_month_stats(lines, table, checkpoint))
    return current_tag_month_stats(spark, table)


def trend_report_job(spark, data_dir, top_n: int = trends.DEFAULT_TOP_N):
    """The fifteen report folders from the raw dump; rows written per report."""
    classified = dump.classify_lines(_dump_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = run_trend_reports(spark, dump.questions_of(classified), dump.answers_of(classified),
                                   scratch_path(spark, "trend-reports"), top_n)
    finally:
        classified.unpersist()
    return counts


def trend_reports_from_tables(spark, data_dir, top_n: int = trends.DEFAULT_TOP_N):
    """The fifteen report folders from loaded tables; rows written per report."""
    return run_trend_reports(spark, _questions(spark, data_dir), _answers(spark, data_dir),
                             scratch_path(spark, "trend-reports"), top_n)


def tag_stats_single_csv(spark, data_dir):
    """The tag leaderboard as one headed CSV file, read back."""
    board = tag_stats(spark, data_dir)
    path = scratch_path(spark, "tag-stats-csv")
    write_single_csv(board, path, [F.desc(S.QUESTION_COUNT), F.asc(S.TAG)])
    return read_csv(spark, path, board.schema)


def tag_yearly_growth(spark, data_dir):
    """Questions per tag and year, with the change against the previous year."""
    return trends.tag_yearly_growth(tag_month_stats_filled(spark, data_dir))


def tag_lifetimes(spark, data_dir):
    """First and last month, active months and questions of every tag."""
    return trends.tag_lifetimes(activity.tag_month_stats(_questions(spark, data_dir)))


def new_tags_by_month(spark, data_dir):
    """Tags first asked about in each month."""
    return trends.new_tags_by_month(activity.tag_month_stats(_questions(spark, data_dir)))


def tag_month_ranks(spark, data_dir):
    """Each tag's popularity rank within each month."""
    return trends.tag_month_ranks(activity.tag_month_stats(_questions(spark, data_dir)))


def tag_trend_direction(spark, data_dir):
    """Whether each tag's popularity grows, shrinks or is stable over the whole period."""
    return trends.tag_trend_direction(tag_month_stats_filled(spark, data_dir))


def tag_forecast(spark, data_dir):
    """Each tag's expected questions in the last known year and in the coming one."""
    return forecast.tag_forecast(activity.tag_month_stats(_questions(spark, data_dir)))


def related_tags(spark, data_dir):
    """Pairs of tags on the same questions, and how strongly they overlap."""
    return related.related_tags(_questions(spark, data_dir))


def answerer_retention(spark, data_dir):
    """How many of each month's new answerers answer in later months."""
    return community.answerer_retention(_answers(spark, data_dir))


def answerer_rank(spark, data_dir):
    """The site's experts, ranked by whom they help."""
    return _answerer_rank(helps(*_posts(spark, data_dir)))


def unanswered_wait_by_tag(spark, data_dir):
    """How long askers in each tag wait, counting the questions that still have no answer."""
    latest = [posts.agg(F.max(epoch_millis(F.col("creation_date"), posts.schema["creation_date"].dataType))).scalar() for posts in _posts(spark, data_dir)]
    return latency.unanswered_wait_by_tag(_questions(spark, data_dir), _answers(spark, data_dir), F.greatest(*latest))


def delivery_refresh_job(spark, data_dir):
    """Monthly tag statistics kept current while question deliveries come in: the first, then all others."""
    rows, folder = read_table(spark, data_dir, "question_deliveries"), scratch_path(spark, "refreshed")
    first = F.col("delivery") == rows.agg(F.min("delivery")).scalar()
    take_deliveries(spark, rows.filter(first), folder)
    return take_deliveries(spark, rows.filter(~first), folder)


def published_figure_revisions(spark, data_dir):
    """The published monthly figures that each question delivery changes, before and after it."""
    return _published_figure_revisions(read_table(spark, data_dir, "question_deliveries"))


def question_history_job(spark, data_dir):
    """Every version of every question, with the deliveries between which it held."""
    return take_into_history(spark, read_table(spark, data_dir, "question_deliveries"), scratch_path(spark, "history"))


def answerer_moves(spark, data_dir):
    """From which tag to which the site's helpers move from year to year."""
    return _answerer_moves(_questions(spark, data_dir), _answers(spark, data_dir))


def answerers_in_any_period(spark, data_dir):
    """Estimated distinct answerers per tag in every span of 12 months, from stored monthly summaries."""
    return answerers_in_periods(take_answers(spark, _questions(spark, data_dir), _answers(spark, data_dir), scratch_path(spark, "answerers")))


def tag_change_points(spark, data_dir):
    """The runs of months over which each tag kept a steady share of the questions."""
    return _tag_change_points(activity.tag_month_stats(_questions(spark, data_dir)))


def tag_spelling_losses(spark, data_dir):
    """How many questions each tag misses because they spell it differently."""
    return _tag_spelling_losses(_questions(spark, data_dir))
