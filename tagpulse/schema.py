"""Column names and schemas shared by every module.

Two canonical tables carry the data model:

* question rows: one row per question and tag (a question with three tags gives
  three rows), with the counts the site declares for the question;
* answer rows: one row per answer, tagged only through its question.

Result columns keep the names report readers already know (``questionCount``,
``avgTimeToAnswerMs`` ...), so reports stay comparable across runs.
"""

from pyspark.sql import types as T

# Tag used for a question that carries no tag at all.
NO_TAG = "--no-tag--"

# Canonical question rows (one per question and tag).
QID = "qid"
ANSWER_COUNT = "answerCount"
ACCEPTED_ANSWER_ID = "acceptedAnswerId"
VIEW_COUNT = "viewCount"
TAG = "tag"
MONTH = "month"
Q_TIMESTAMP = "qTimestamp"
Q_OWNER = "qOwnerUserId"

QUESTION_COLUMNS = [QID, ANSWER_COUNT, ACCEPTED_ANSWER_ID, VIEW_COUNT, TAG, MONTH, Q_TIMESTAMP, Q_OWNER]

QUESTION_SCHEMA = T.StructType([
    T.StructField(QID, T.LongType()),
    T.StructField(ANSWER_COUNT, T.LongType()),
    T.StructField(ACCEPTED_ANSWER_ID, T.LongType()),
    T.StructField(VIEW_COUNT, T.LongType()),
    T.StructField(TAG, T.StringType()),
    T.StructField(MONTH, T.StringType()),
    T.StructField(Q_TIMESTAMP, T.LongType()),
    T.StructField(Q_OWNER, T.LongType()),
])

# Canonical answer rows.
AID = "aid"
PARENT_ID = "parentId"
A_TIMESTAMP = "aTimestamp"
A_OWNER = "aOwnerUserId"

ANSWER_COLUMNS = [AID, PARENT_ID, MONTH, A_TIMESTAMP, A_OWNER]

ANSWER_SCHEMA = T.StructType([
    T.StructField(AID, T.LongType()),
    T.StructField(PARENT_ID, T.LongType()),
    T.StructField(MONTH, T.StringType()),
    T.StructField(A_TIMESTAMP, T.LongType()),
    T.StructField(A_OWNER, T.LongType()),
])

# The six question measures of a tag (and month), in report order.
QUESTION_COUNT = "questionCount"
QUESTION_WITH_ANSWER_COUNT = "questionWithAnswerCount"
QUESTION_WITHOUT_ANSWER_COUNT = "questionWithoutAnswerCount"
QUESTION_WITH_ACCEPTED_ANSWER_COUNT = "questionWithAcceptedAnswerCount"

MEASURES = [
    QUESTION_COUNT,
    ANSWER_COUNT,
    QUESTION_WITH_ANSWER_COUNT,
    QUESTION_WITHOUT_ANSWER_COUNT,
    QUESTION_WITH_ACCEPTED_ANSWER_COUNT,
    VIEW_COUNT,
]

TAG_MONTH_STATS_COLUMNS = [TAG, MONTH] + MEASURES
TAG_STATS_COLUMNS = [TAG] + MEASURES

# Other result columns.
COUNT_AGG = "countAgg"
TIME_MS = "timeMs"
AVG_TIME_MS = "avgTimeToAnswerMs"
MIN_TIME_MS = "minTimeToAnswerMs"
AVG_TIME_TEXT = "avgTimeToAnswerHuman"
MIN_TIME_TEXT = "minTimeToAnswerHuman"

# Columns of the raw dump line table.
LINE = "value"
