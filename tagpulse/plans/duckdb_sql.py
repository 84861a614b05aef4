"""The table-based analyses stated in plain SQL, for DuckDB.

Each constant computes, over the loaded tables ``question_posts`` and
``answer_posts`` (registered as views of those names), the same rows as the
catalog function of the same name. The tests run both and compare them, which
checks the Spark plans against an independent, straightforward statement of
each analysis. Percentages round through a decimal of the shortest double text,
which is how Spark rounds doubles half up.
"""

# Question rows exploded per tag, as in tagpulse.sources.tables.question_tag_rows.
QUESTION_TAG_ROWS_CTE = """
qp AS (
  SELECT *, substring(tags, 2, length(tags) - 2) AS inner_tags,
         regexp_replace(substring(tags, 2, length(tags) - 2), '(><)+$', '') AS stripped_tags
  FROM question_posts
),
qt AS (
  SELECT qid,
         unnest(CASE
           WHEN tags IS NULL OR tags = '' THEN ['--no-tag--']
           WHEN length(tags) = 1 THEN NULL
           WHEN strpos(inner_tags, '><') = 0 THEN [inner_tags]
           WHEN stripped_tags = '' THEN ['--no-tag--']
           ELSE string_split(stripped_tags, '><') END) AS tag,
         strftime(creation_date, '%Y-%m-01') AS month,
         epoch_ms(creation_date) AS q_ms,
         answer_count, accepted_answer_id, view_count, owner_user_id
  FROM qp
),
ap AS (
  SELECT aid, parent_id, epoch_ms(creation_date) AS a_ms, owner_user_id FROM answer_posts
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join((QUESTION_TAG_ROWS_CTE,) + ctes)


def _pct(part: str, whole: str) -> str:
    ratio = f"({part}) / nullif({whole}, 0) * 100"
    return f"CAST(round(CAST(CAST({ratio} AS VARCHAR) AS DECIMAL(38,25)), 2) AS DOUBLE)"


def _spell(ms: str) -> str:
    units = [("week", 604800000), ("day", 86400000), ("hour", 3600000),
             ("minute", 60000), ("second", 1000), ("millisecond", 1)]
    parts, outer = [], None
    for name, size in units:
        within = f"({ms})" if outer is None else f"(({ms}) % {outer})"
        amount = f"({within} // {size})"
        parts.append(f"CASE WHEN {amount} <> 0 THEN CAST({amount} AS VARCHAR) || ' {name}' "
                     f"|| CASE WHEN {amount} = 1 THEN '' ELSE 's' END END")
        outer = size
    arr = f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"
    return (f"CASE WHEN ({ms}) IS NULL THEN NULL WHEN len({arr}) = 0 THEN '0 milliseconds' "
            f"WHEN len({arr}) = 1 THEN {arr}[1] "
            f"ELSE array_to_string({arr}[1:len({arr}) - 1], ', ') || ' and ' || {arr}[len({arr})] END")


QUESTION_TAG_ROWS_SQL = _with() + """
SELECT qid, tag, month, q_ms, answer_count, accepted_answer_id, view_count, owner_user_id FROM qt"""

VIEWS_BY_TAG_SQL = _with() + """
SELECT tag, CAST(sum(view_count) AS BIGINT) AS viewCount FROM qt GROUP BY tag"""

VIEWS_BY_TAG_MONTH_SQL = _with() + """
SELECT tag, month, CAST(sum(view_count) AS BIGINT) AS viewCount FROM qt GROUP BY tag, month
ORDER BY tag, month"""

QUESTIONS_BY_TAG_SQL = _with() + """
SELECT tag, count(*) AS countAgg FROM qt GROUP BY tag"""

QUESTIONS_BY_TAG_MONTH_SQL = _with() + """
SELECT tag, month, count(*) AS countAgg FROM qt GROUP BY tag, month"""

TAG_USES_BY_MONTH_SQL = _with() + """
SELECT month, count(*) AS countAgg FROM qt GROUP BY month"""

ANSWERS_BY_TAG_SQL = _with() + """
SELECT tag, CAST(sum(answer_count) AS BIGINT) AS answerCount FROM qt GROUP BY tag
ORDER BY answerCount DESC, tag"""

ACCEPTED_ANSWERS_BY_TAG_SQL = _with() + """
SELECT tag, count(*) AS countAgg FROM qt WHERE accepted_answer_id IS NOT NULL GROUP BY tag
ORDER BY countAgg DESC, tag"""

AVG_ANSWERS_BY_TAG_SQL = _with() + """
SELECT tag, avg(answer_count) AS avgAnswerCount FROM qt GROUP BY tag
ORDER BY avgAnswerCount DESC, tag"""

ANSWERS_BY_TAG_MONTH_SQL = _with() + """
SELECT tag, month, count(*) AS questionCount, CAST(sum(answer_count) AS BIGINT) AS answerCount
FROM qt GROUP BY tag, month"""

ANSWERED_BY_TAG_MONTH_SQL = _with() + """
SELECT tag, month, count(*) FILTER (WHERE answer_count > 0) AS questionWithAnswerCount
FROM qt GROUP BY tag, month"""

_TM = """tm AS (
  SELECT tag, month, count(*) AS questionCount,
         CAST(sum(answer_count) AS BIGINT) AS answerCount,
         count(*) FILTER (WHERE answer_count > 0) AS questionWithAnswerCount,
         count(*) FILTER (WHERE answer_count = 0) AS questionWithoutAnswerCount,
         count(accepted_answer_id) AS questionWithAcceptedAnswerCount,
         CAST(sum(view_count) AS BIGINT) AS viewCount
  FROM qt GROUP BY tag, month
)"""

_MEASURES = ("questionCount, answerCount, questionWithAnswerCount, questionWithoutAnswerCount, "
             "questionWithAcceptedAnswerCount, viewCount")

TAG_MONTH_STATS_SQL = _with(_TM) + f"""
SELECT tag, month, {_MEASURES} FROM tm"""

MERGE_TAG_MONTH_STATS_SQL = TAG_MONTH_STATS_SQL

TAG_COUNT_SQL = _with() + """
SELECT count(DISTINCT tag) AS tagCount FROM qt"""

_CALENDAR = """calendar AS (
  SELECT strftime(d, '%Y-%m-%d') AS month
  FROM (SELECT unnest(generate_series(CAST(min(month) AS DATE), CAST(max(month) AS DATE),
                                      INTERVAL 1 MONTH)) AS d FROM qt)
)"""

MONTH_CALENDAR_SQL = _with(_CALENDAR) + """
SELECT month FROM calendar"""

_FILLED = """filled AS (
  SELECT g.tag, g.month,
         coalesce(tm.questionCount, 0) AS questionCount,
         coalesce(tm.answerCount, 0) AS answerCount,
         coalesce(tm.questionWithAnswerCount, 0) AS questionWithAnswerCount,
         coalesce(tm.questionWithoutAnswerCount, 0) AS questionWithoutAnswerCount,
         coalesce(tm.questionWithAcceptedAnswerCount, 0) AS questionWithAcceptedAnswerCount,
         coalesce(tm.viewCount, 0) AS viewCount
  FROM (SELECT t.tag, c.month FROM (SELECT DISTINCT tag FROM tm) t, calendar c) g
  LEFT JOIN tm ON tm.tag = g.tag AND tm.month = g.month
)"""

TAG_MONTH_STATS_FILLED_SQL = _with(_TM, _CALENDAR, _FILLED) + f"""
SELECT tag, month, {_MEASURES} FROM filled"""


def _shares(source: str) -> str:
    return f"""
SELECT s.tag, s.month,
       {_pct('s.questionCount', 't.total')} AS questions,
       {_pct('s.questionWithAnswerCount', 's.questionCount')} AS questionWithAnswer,
       {_pct('s.questionWithoutAnswerCount', 's.questionCount')} AS questionWithoutAnswer,
       {_pct('s.questionWithAcceptedAnswerCount', 's.questionCount')} AS questionWithAcceptedAnswer
FROM {source} s JOIN (SELECT month, sum(questionCount) AS total FROM {source} GROUP BY month) t
  ON s.month = t.month"""


TAG_MONTH_SHARES_SQL = _with(_TM, _CALENDAR, _FILLED) + _shares("filled")

_BY_TAG = """by_tag AS (
  SELECT tag,
         CAST(sum(questionCount) AS BIGINT) AS questionCount,
         CAST(sum(answerCount) AS BIGINT) AS answerCount,
         CAST(sum(questionWithAnswerCount) AS BIGINT) AS questionWithAnswerCount,
         CAST(sum(questionWithoutAnswerCount) AS BIGINT) AS questionWithoutAnswerCount,
         CAST(sum(questionWithAcceptedAnswerCount) AS BIGINT) AS questionWithAcceptedAnswerCount,
         CAST(sum(viewCount) AS BIGINT) AS viewCount
  FROM tm GROUP BY tag
)"""

TAG_STATS_SQL = _with(_TM, _BY_TAG) + f"""
SELECT tag, {_MEASURES} FROM by_tag ORDER BY questionCount DESC, tag"""

TAG_STATS_SINGLE_CSV_SQL = TAG_STATS_SQL

_TOP = """top AS (
  SELECT row_number() OVER (ORDER BY questionCount DESC, tag) AS rank, tag
  FROM by_tag ORDER BY questionCount DESC, tag LIMIT 100
)"""

TOP_TAGS_SQL = _with(_TM, _BY_TAG, _TOP) + """
SELECT CAST(rank AS INTEGER) AS rank, tag FROM top ORDER BY rank"""

TOP_TAG_STATS_SQL = _with(_TM, _BY_TAG, _TOP) + f"""
SELECT b.tag, {', '.join('b.' + m.strip() for m in _MEASURES.split(','))}
FROM by_tag b JOIN top USING (tag) ORDER BY top.rank"""

_TOP_MONTHLY = """top_monthly AS (
  SELECT f.* FROM filled f WHERE f.tag IN (SELECT tag FROM top)
)"""

TOP_TAG_MONTH_STATS_SQL = _with(_TM, _CALENDAR, _FILLED, _BY_TAG, _TOP, _TOP_MONTHLY) + f"""
SELECT tag, month, {_MEASURES} FROM top_monthly"""

TOP_TAG_MONTH_SHARES_SQL = _with(_TM, _CALENDAR, _FILLED, _BY_TAG, _TOP, _TOP_MONTHLY) + _shares(
    "top_monthly")

TAG_SHARES_SQL = _with(_TM, _BY_TAG) + f"""
SELECT tag,
       {_pct('questionCount', '(SELECT sum(questionCount) FROM by_tag)')} AS questions,
       {_pct('questionWithAnswerCount', 'questionCount')} AS questionWithAnswer,
       {_pct('questionWithoutAnswerCount', 'questionCount')} AS questionWithoutAnswer,
       {_pct('questionWithAcceptedAnswerCount', 'questionCount')} AS questionWithAcceptedAnswer,
       {_pct('viewCount', '(SELECT sum(viewCount) FROM by_tag)')} AS viewCount
FROM by_tag ORDER BY questionCount DESC, tag"""

_FIRST = """first_delay AS (
  SELECT qt.qid, qt.tag, min(ap.a_ms - qt.q_ms) AS timeMs
  FROM qt JOIN ap ON ap.parent_id = qt.qid
  WHERE qt.answer_count > 0
  GROUP BY qt.qid, qt.tag
)"""

_ACCEPTED = """accepted_delay AS (
  SELECT qt.qid, qt.tag, min(ap.a_ms - qt.q_ms) AS timeMs
  FROM qt JOIN ap ON ap.aid = qt.accepted_answer_id
  GROUP BY qt.qid, qt.tag
)"""

TIME_TO_FIRST_ANSWER_SQL = _with(_FIRST) + """
SELECT qid, tag, timeMs FROM first_delay"""

TIME_TO_ACCEPTED_ANSWER_SQL = _with(_ACCEPTED) + """
SELECT qid, tag, timeMs FROM accepted_delay"""

ANSWER_DELAY_TEXT_SQL = _with(_FIRST) + f"""
SELECT qid, tag, timeMs, {_spell('timeMs')} AS timeText FROM first_delay"""


def _delay_by_tag(source: str) -> str:
    return f"""
SELECT tag, avgTimeToAnswerMs, minTimeToAnswerMs,
       {_spell('CAST(trunc(avgTimeToAnswerMs) AS BIGINT)')} AS avgTimeToAnswerHuman,
       {_spell('minTimeToAnswerMs')} AS minTimeToAnswerHuman
FROM (SELECT tag, avg(timeMs) AS avgTimeToAnswerMs, min(timeMs) AS minTimeToAnswerMs
      FROM {source} GROUP BY tag)
ORDER BY avgTimeToAnswerMs, tag"""


def _delay_overall(source: str) -> str:
    return f"""
SELECT avgTimeToAnswerMs, {_spell('CAST(trunc(avgTimeToAnswerMs) AS BIGINT)')} AS avgTimeToAnswerHuman
FROM (SELECT avg(timeMs) AS avgTimeToAnswerMs FROM {source})"""


def _delay_by_tag_month(source: str) -> str:
    return f"""
SELECT d.tag, m.month, count(*) AS questionCount, avg(d.timeMs) AS avgTimeToAnswerMs,
       min(d.timeMs) AS minTimeToAnswerMs
FROM {source} d JOIN (SELECT DISTINCT qid, month FROM qt) m ON m.qid = d.qid
GROUP BY d.tag, m.month"""


FIRST_ANSWER_TIME_BY_TAG_SQL = _with(_FIRST) + _delay_by_tag("first_delay")
FIRST_ANSWER_TIME_OVERALL_SQL = _with(_FIRST) + _delay_overall("first_delay")
ACCEPTED_ANSWER_TIME_BY_TAG_SQL = _with(_ACCEPTED) + _delay_by_tag("accepted_delay")
ACCEPTED_ANSWER_TIME_OVERALL_SQL = _with(_ACCEPTED) + _delay_overall("accepted_delay")
FIRST_ANSWER_TIME_BY_TAG_MONTH_SQL = _with(_FIRST) + _delay_by_tag_month("first_delay")
ACCEPTED_ANSWER_TIME_BY_TAG_MONTH_SQL = _with(_ACCEPTED) + _delay_by_tag_month("accepted_delay")

FIRST_ANSWER_TIME_PERCENTILES_SQL = _with(_FIRST) + """
SELECT tag, n,
       max(timeMs) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS medianMs,
       max(timeMs) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90Ms
FROM (SELECT tag, timeMs,
             row_number() OVER (PARTITION BY tag ORDER BY timeMs, qid) AS rn,
             count(*) OVER (PARTITION BY tag) AS n
      FROM first_delay)
GROUP BY tag, n"""

_PER_USER = """per_user AS (
  SELECT qt.tag, ap.owner_user_id AS aOwnerUserId, count(*) AS answerCount
  FROM qt JOIN ap ON ap.parent_id = qt.qid
  WHERE qt.answer_count > 0 AND ap.owner_user_id IS NOT NULL
  GROUP BY qt.tag, ap.owner_user_id
)"""

_ACCEPTED_PER_USER = """accepted_per_user AS (
  SELECT qt.tag, ap.owner_user_id AS aOwnerUserId, count(*) AS answerCount
  FROM qt JOIN ap ON ap.aid = qt.accepted_answer_id
  GROUP BY qt.tag, ap.owner_user_id
)"""

ANSWERS_BY_TAG_USER_SQL = _with(_PER_USER) + """
SELECT tag, aOwnerUserId, answerCount FROM per_user
ORDER BY answerCount DESC, tag, aOwnerUserId"""

ACCEPTED_ANSWERS_BY_TAG_USER_SQL = _with(_ACCEPTED_PER_USER) + """
SELECT tag, aOwnerUserId, answerCount FROM accepted_per_user
ORDER BY answerCount DESC, tag, aOwnerUserId NULLS FIRST"""

ANSWERERS_BY_TAG_SQL = _with(_PER_USER) + """
SELECT tag, count(aOwnerUserId) AS countAgg FROM per_user GROUP BY tag ORDER BY countAgg DESC, tag"""

EXPERTS_BY_TAG_SQL = _with(_ACCEPTED_PER_USER) + """
SELECT tag, count(aOwnerUserId) AS countAgg FROM accepted_per_user GROUP BY tag
ORDER BY countAgg DESC, tag"""


def _top_users(source: str) -> str:
    return f"""
SELECT tag, CAST(rank AS INTEGER) AS rank, aOwnerUserId, answerCount
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY answerCount DESC, aOwnerUserId) AS rank
      FROM {source} WHERE aOwnerUserId IS NOT NULL)
WHERE rank <= 10"""


TOP_ANSWERERS_BY_TAG_SQL = _with(_PER_USER) + _top_users("per_user")
TOP_EXPERTS_BY_TAG_SQL = _with(_ACCEPTED_PER_USER) + _top_users("accepted_per_user")

ORPHAN_ANSWERS_SQL = """
SELECT aid, parent_id FROM answer_posts a
WHERE NOT EXISTS (SELECT 1 FROM question_posts q WHERE q.qid = a.parent_id)"""

ACCEPTED_ANSWER_CHECK_SQL = """
SELECT q.qid, q.accepted_answer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM answer_posts a WHERE a.aid = q.accepted_answer_id)
            THEN 'missing' ELSE 'other_question' END AS status
FROM question_posts q
WHERE q.accepted_answer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM answer_posts a
                  WHERE a.aid = q.accepted_answer_id AND a.parent_id = q.qid)"""

ANSWER_COUNT_MISMATCH_SQL = """
SELECT d.qid, d.declared, coalesce(a.actual, 0) AS actual
FROM (SELECT DISTINCT qid, answer_count AS declared FROM question_posts) d
LEFT JOIN (SELECT parent_id, count(DISTINCT aid) AS actual FROM answer_posts GROUP BY parent_id) a
  ON a.parent_id = d.qid
WHERE d.declared IS DISTINCT FROM coalesce(a.actual, 0)"""

ANSWERS_BEFORE_QUESTION_SQL = """
SELECT DISTINCT a.aid, q.qid, epoch_ms(a.creation_date) - epoch_ms(q.creation_date) AS delayMs
FROM answer_posts a JOIN question_posts q ON a.parent_id = q.qid
WHERE epoch_ms(a.creation_date) - epoch_ms(q.creation_date) < 0"""

REPEATED_POST_ROWS_SQL = """
SELECT 'question_posts' AS source, qid AS id, count(*) AS copies,
       count(DISTINCT (qid, title, tags, creation_date, view_count, answer_count,
                       accepted_answer_id, owner_user_id, score)) AS versions
FROM question_posts GROUP BY qid HAVING count(*) > 1
UNION ALL
SELECT 'answer_posts' AS source, aid AS id, count(*) AS copies,
       count(DISTINCT (aid, parent_id, creation_date, owner_user_id, score)) AS versions
FROM answer_posts GROUP BY aid HAVING count(*) > 1"""

POST_ROW_LINES_SQL = r"""
SELECT value FROM post_xml WHERE regexp_matches(value, '^[\x00-\x20]*<row')"""

# Rows per report folder of the report job run on the loaded tables.
_REPORT_SOURCES = [
    ("allStatsByTagAndMonth", TAG_MONTH_STATS_FILLED_SQL),
    ("allStatsByTagAndMonthInPercentage", TAG_MONTH_SHARES_SQL),
    ("allStatsByTag", TAG_STATS_SQL),
    ("allStatsByTagFromTop", TOP_TAG_STATS_SQL),
    ("allStatsByTagInPercentage", TAG_SHARES_SQL),
    ("allStatsByTagAndMonthFromTop", TOP_TAG_MONTH_STATS_SQL),
    ("allStatsByTagAndMonthInPercentageFromTop", TOP_TAG_MONTH_SHARES_SQL),
    ("timeToFirstAnswerByTag", FIRST_ANSWER_TIME_BY_TAG_SQL),
    ("timeToFirstAnswerAverage", FIRST_ANSWER_TIME_OVERALL_SQL),
    ("timeToAcceptedAnswerByTag", ACCEPTED_ANSWER_TIME_BY_TAG_SQL),
    ("timeToAcceptedAnswerAverage", ACCEPTED_ANSWER_TIME_OVERALL_SQL),
    ("answerCountByTagAndUserId", ANSWERS_BY_TAG_USER_SQL),
    ("answererCountByTag", ANSWERERS_BY_TAG_SQL),
    ("acceptedAnswerCountByTagUserId", ACCEPTED_ANSWERS_BY_TAG_USER_SQL),
    ("expertCountByTag", EXPERTS_BY_TAG_SQL),
]

TREND_REPORTS_FROM_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in _REPORT_SOURCES)

TAG_YEARLY_GROWTH_SQL = _with(_TM, _CALENDAR, _FILLED) + f"""
SELECT *, {_pct('change', 'previousCount')} AS changePct
FROM (SELECT tag, substring(month, 1, 4) AS year, CAST(sum(questionCount) AS BIGINT) AS questionCount,
             count(earlier) AS comparedMonths, CAST(sum(earlier) AS BIGINT) AS previousCount,
             CAST(sum(questionCount - earlier) AS BIGINT) AS change
      FROM (SELECT tag, month, questionCount, lag(questionCount, 12) OVER (PARTITION BY tag ORDER BY month) AS earlier
            FROM filled)
      GROUP BY tag, substring(month, 1, 4))"""

TAG_TREND_DIRECTION_SQL = _with(_TM, _CALENDAR, _FILLED) + """
SELECT tag, slope AS slopePerYear, error AS errorPerYear,
       CASE WHEN slope > 2 * error THEN 'growing' WHEN slope < -2 * error THEN 'shrinking'
            WHEN slope IS NOT NULL THEN 'stable' END AS trend
FROM (SELECT tag, CASE WHEN count(*) > 2 THEN 12 * regr_slope(y, x) END AS slope,
             CASE WHEN count(*) > 2 THEN 12 * sqrt(greatest(0, regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x))
                                                   / (count(*) - 2) / regr_sxx(y, x)) END AS error
      FROM (SELECT tag, datediff('month', min(CAST(month AS DATE)) OVER (), CAST(month AS DATE)) AS x,
                   100.0 * questionCount / nullif(sum(questionCount) OVER (PARTITION BY month), 0) AS y
            FROM filled)
      WHERE y IS NOT NULL GROUP BY tag)"""

RELATED_TAGS_SQL = _with("""
tagged AS (SELECT DISTINCT qid, tag FROM qt WHERE tag IS NOT NULL)""", """
sizes AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag)""", """
pairs AS (SELECT a.tag AS tagA, b.tag AS tagB, count(*) AS questionCount
          FROM tagged a JOIN tagged b ON a.qid = b.qid AND a.tag < b.tag GROUP BY a.tag, b.tag)""") + """
SELECT tagA, tagB, questionCount, questionCount / (a.n + b.n - questionCount) AS overlap
FROM pairs JOIN sizes a ON a.tag = tagA JOIN sizes b ON b.tag = tagB"""

ANSWERER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT owner_user_id AS u, date_trunc('month', creation_date) AS m
                FROM answer_posts WHERE owner_user_id IS NOT NULL),
firsts AS (SELECT u, min(m) AS f FROM months GROUP BY u),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f),
grid AS (SELECT f, n, unnest(range(0, datediff('month', f, (SELECT max(m) FROM months)) + 1)) AS k FROM sizes),
active AS (SELECT f, datediff('month', f, m) AS k, count(*) AS x FROM months JOIN firsts USING (u) GROUP BY ALL)
SELECT strftime(f, '%Y-%m-01') AS cohort, CAST(k AS INTEGER) AS monthsSince, n AS cohortSize,
       coalesce(x, 0) AS activeUsers, {_pct('coalesce(x, 0)', 'n')} AS retention
FROM grid LEFT JOIN active USING (f, k)"""

TAG_LIFETIMES_SQL = _with(_TM) + """
SELECT tag, min(month) AS firstMonth, max(month) AS lastMonth, count(*) AS activeMonths,
       CAST(sum(questionCount) AS BIGINT) AS questionCount
FROM tm GROUP BY tag"""

NEW_TAGS_BY_MONTH_SQL = _with(_TM) + """
SELECT firstMonth AS month, count(*) AS newTags
FROM (SELECT tag, min(month) AS firstMonth FROM tm GROUP BY tag) GROUP BY firstMonth"""

TAG_MONTH_RANKS_SQL = _with(_TM) + """
SELECT month, tag,
       CAST(row_number() OVER (PARTITION BY month ORDER BY questionCount DESC, tag) AS INTEGER) AS rank,
       questionCount
FROM tm"""

ANSWERER_MOVES_SQL = _with("""
pairs AS (SELECT DISTINCT a.owner_user_id AS u, a.aid, qt.tag, year(a.creation_date) AS y
          FROM qt JOIN answer_posts a ON a.parent_id = qt.qid
          WHERE qt.answer_count > 0 AND a.owner_user_id IS NOT NULL AND a.creation_date IS NOT NULL)""", """
counts AS (SELECT u, y, tag, count(*) AS n FROM pairs GROUP BY u, y, tag)""", """
homes AS (SELECT u, y, first(tag ORDER BY n DESC, tag) AS tag FROM counts GROUP BY u, y)""", """
moves AS (SELECT lag(tag) OVER (PARTITION BY u ORDER BY y) AS fromTag, tag AS toTag FROM homes)""") + """
SELECT fromTag, toTag, count(*) AS moveCount, count(*) / sum(count(*)) OVER (PARTITION BY fromTag) AS share
FROM moves WHERE fromTag IS NOT NULL GROUP BY fromTag, toTag"""

_SPACES = r"[\x09-\x0D\x{85}\p{Z}]+"

TAG_SPELLING_LOSSES_SQL = _with("""
parts AS (SELECT qid, tag, unnest(string_split(tag, '|')) AS part FROM (SELECT DISTINCT qid, tag FROM qt))""", f"""
meant AS (SELECT qid, tag, lower(regexp_replace(part, '^{_SPACES}|{_SPACES}$', '', 'g')) AS clean FROM parts)""", """
counts AS (SELECT clean, count(DISTINCT qid) FILTER (WHERE tag = clean) AS exactCount, count(DISTINCT qid) AS allCount,
                  count(DISTINCT tag) AS spellings FROM meant WHERE clean <> '' GROUP BY clean)""") + """
SELECT clean AS cleanTag, exactCount, allCount, allCount - exactCount AS missedCount, spellings
FROM counts WHERE allCount > exactCount"""

_STATE = "title, tags, creation_date, view_count, answer_count, accepted_answer_id, owner_user_id, score"

QUESTION_HISTORY_JOB_SQL = f"""
WITH states AS (SELECT * FROM question_deliveries
                QUALIFY row_number() OVER (PARTITION BY qid, delivery ORDER BY arrival DESC) = 1),
marked AS (SELECT *, row({_STATE}) AS state, lag(row({_STATE})) OVER (PARTITION BY qid ORDER BY delivery) AS before FROM states)
SELECT qid, delivery AS validFrom, lead(delivery) OVER (PARTITION BY qid ORDER BY delivery) AS validTo, {_STATE}
FROM marked WHERE state IS DISTINCT FROM before"""
