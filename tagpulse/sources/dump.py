"""Posts dump ingest: one ``<row .../>`` element per line -> question, answer and reject tables.

A dump line is read once. Lines that do not start with ``<row`` (the XML
declaration, ``<posts>`` wrappers, blank lines) are not posts. Each row line is
classified in a single pass into exactly one of:

``question``   valid PostTypeId 1 line, one output row per tag;
``answer``     valid PostTypeId 2 line;
``other_type`` well-formed line with another integer PostTypeId (wiki etc.);
``rejected``   anything else, with a short reason; the job goes on.

A row line must be one well-formed XML element with only white space after it.
Attribute values are decoded by Spark's XML reader (``from_xml``), which also
flags undefined entities, a raw ``<``, repeated attributes and cut lines; a
structural pattern adds the "nothing after the element" rule, and attribute
names are matched case-sensitively as XML requires. Integers are an optional
``-`` then digits; ``ViewCount`` must fit 32 bits; ``CreationDate`` must be
exactly ``yyyy-MM-ddTHH:mm:ss.SSS``, a real date, read as UTC.

The parse is expanded with ``inline(array(from_xml(...)))`` so that later
filters on parsed fields cannot copy the XML parse into each predicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.functions.tags import tag_array
from tagpulse.functions.time import month_of_text

# A post row line: after leading characters 0-32, the text starts with "<row".
ROW_LINE = r"^[\x00-\x20]*<row"

_WS = r"[\x20\t\r\n]"
_NAME = r"[^\x20\t\r\n=<>/\"']++"
_QUOTED = r"(?:\"[^\"<]*+\"|'[^'<]*+')"
# What may stand inside the element: anything up to the first end tag outside a comment.
_INSIDE = rf"(?:[^<]++|<!--(?:[^-]|-(?!->))*+-->|<(?!/row{_WS}*>))*+"
# Whole-line shape: one <row> element (empty-element or with an end tag), attributes
# separated by white space, quoted values without a raw "<", only white space after.
# The XML reader judges names and what is inside.
ROW_ELEMENT = (rf"^{_WS}*+<row(?:{_WS}++{_NAME}{_WS}*+={_WS}*+{_QUOTED})*+"
               rf"{_WS}*+(?:/>|>{_INSIDE}</row{_WS}*+>){_WS}*+\z")
# One attribute (name and quoted value) of the start tag; group 1 is the name. Each
# begins where the last one ended, so text inside the element is never taken for one.
_ATTRIBUTE = rf"(?:^[\x00-\x20]*+<row|\G(?<!^)){_WS}++({_NAME}){_WS}*+={_WS}*+(?:\"[^\"]*+\"|'[^']*+')"

# What every question line holds: type 1, maybe after zeros or with digits as character
# references. Names in any case, as the XML reader matches them.
_TYPE_ONE = rf"(?i)PostTypeId{_WS}*+={_WS}*+[\"']0*+(?:1[\"']|&)"

INTEGER = r"^-?[0-9]+\z"
CREATION_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

# Attributes the reports read; everything else in a row (Body, Score ...) is ignored.
ATTRIBUTES = ["Id", "PostTypeId", "ParentId", "AcceptedAnswerId", "CreationDate",
              "ViewCount", "AnswerCount", "OwnerUserId", "Tags"]

_XML_SCHEMA = ", ".join(f"_{a} string" for a in ATTRIBUTES) + ", _corrupt_record string"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

DISPOSITIONS = ["not_a_row", "question", "answer", "other_type", "rejected"]

REJECTED_COLUMNS = ["value", "reason"]


def read_dump_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Dump lines as a one-column (``value``) table.

    ``fmt="text"`` reads a ``posts.xml`` file (or folder of files) line by
    line; ``fmt="parquet"`` reads lines already stored as a ``value`` column.
    """
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.schema(f"{S.LINE} string").format(fmt).load(path).select(S.LINE)


def post_row_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold a post row, unchanged (broken rows included)."""
    return lines.filter(F.col(S.LINE).rlike(ROW_LINE))


def question_candidates(lines: DataFrame) -> DataFrame:
    """All lines that may hold a question, unchanged: found by a text search, far cheaper than the parse.

    For readers of questions alone; a few other lines may pass, and most rejected ones do not.
    """
    return lines.filter(F.col(S.LINE).rlike(_TYPE_ONE))


def _integer_ok(value: F.Column, sql_type: str = "bigint") -> F.Column:
    return value.rlike(INTEGER) & value.try_cast(sql_type).isNotNull()


def _integer_problem(name: str, required: bool) -> F.Column:
    value, ok = F.col(f"a_{name}"), F.col(f"ok_{name}")
    if required:
        return F.when(value.isNull(), F.lit(f"missing {name}")).when(~ok, F.lit(f"bad {name}"))
    return F.when(value.isNotNull() & ~ok, F.lit(f"bad {name}"))


def _creation_ms(value: F.Column) -> F.Column:
    stamp = F.try_to_timestamp(F.concat(value, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(value.rlike(CREATION_DATE), F.unix_millis(stamp))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every dump line with its disposition, reason and typed post fields.

    Columns: ``kind`` (one of :data:`DISPOSITIONS`), ``reason`` (rejected
    lines only), ``value`` (the raw line, kept for rejected lines only, so
    caching this table does not cache post bodies), ``id``, ``parentId``,
    ``acceptedAnswerId``, ``viewCount``, ``answerCount``, ``ownerUserId``,
    ``ms``, ``month`` and ``tags`` (array).

    The work is staged so each expression is evaluated once per line: the
    parse, then the attributes present under their exact names, then their
    validity, then the disposition.
    """
    line = F.col(S.LINE)
    is_row = line.rlike(ROW_LINE)
    parsed = lines.select(
        line,
        is_row.alias("_is_row"),
        F.when(is_row, line.rlike(ROW_ELEMENT)).alias("_shape_ok"),
        F.when(is_row, F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 1)).alias("_names"),
        F.inline(F.array(F.from_xml(F.when(is_row, line), _XML_SCHEMA, _XML_OPTIONS))),
    )
    present = parsed.select(
        line, "_is_row",
        (F.col("_shape_ok") & F.col("_corrupt_record").isNull()).alias("_well_formed"),
        *[F.when(F.array_contains(F.col("_names"), a), F.col(f"_{a}")).alias(f"a_{a}")
          for a in ATTRIBUTES])

    integers = {"Id": "bigint", "ParentId": "bigint", "AcceptedAnswerId": "bigint",
                "AnswerCount": "bigint", "OwnerUserId": "bigint", "ViewCount": "int",
                "PostTypeId": "bigint"}
    typed = present.select(
        line, "_is_row", "_well_formed",
        *[F.col(f"a_{a}") for a in ATTRIBUTES],
        *[_integer_ok(F.col(f"a_{a}"), t).alias(f"ok_{a}") for a, t in integers.items()],
        F.col("a_PostTypeId").try_cast("bigint").alias("_type"),
        _creation_ms(F.col("a_CreationDate")).alias("ms"),
        tag_array(F.col("a_Tags")).alias("tags"),
    )

    date_problem = (F.when(F.col("a_CreationDate").isNull(), F.lit("missing CreationDate"))
                    .when(F.col("ms").isNull(), F.lit("bad CreationDate")))
    question_problem = F.coalesce(
        _integer_problem("Id", True), date_problem,
        _integer_problem("AnswerCount", True), _integer_problem("ViewCount", True),
        _integer_problem("OwnerUserId", False), _integer_problem("AcceptedAnswerId", False),
        F.when(F.col("tags").isNull(), F.lit("bad Tags")))
    answer_problem = F.coalesce(
        _integer_problem("Id", True), _integer_problem("ParentId", True), date_problem,
        _integer_problem("OwnerUserId", False))
    post_type, type_num = F.col("a_PostTypeId"), F.col("_type")
    reason = (F.when(~F.col("_is_row"), F.lit(None).cast("string"))
              .when(~F.col("_well_formed"), F.lit("malformed xml"))
              .when(post_type.isNull(), F.lit("missing PostTypeId"))
              .when(~post_type.rlike(INTEGER), F.lit("bad PostTypeId"))
              .when(type_num == 1, question_problem)
              .when(type_num == 2, answer_problem))
    reasoned = typed.select("*", reason.alias("reason"))

    kind = (F.when(~F.col("_is_row"), F.lit("not_a_row"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .when(type_num == 1, F.lit("question"))
            .when(type_num == 2, F.lit("answer"))
            .otherwise(F.lit("other_type")))
    decided = reasoned.select("*", kind.alias("kind"))
    post = F.col("kind").isin("question", "answer")
    # The result is produced by a generator, so filters applied later (on kind)
    # stay above it instead of being pushed down and re-evaluating the checks.
    return decided.select(F.inline(F.array(F.struct(
        "kind", "reason",
        F.when(F.col("reason").isNotNull(), line).alias(S.LINE),
        F.when(post, F.col("a_Id").try_cast("bigint")).alias("id"),
        F.when(post, F.col("a_ParentId").try_cast("bigint")).alias("parentId"),
        F.when(post, F.col("a_AcceptedAnswerId").try_cast("bigint")).alias("acceptedAnswerId"),
        F.when(post, F.col("a_ViewCount").try_cast("int").cast("bigint")).alias("viewCount"),
        F.when(post, F.col("a_AnswerCount").try_cast("bigint")).alias("answerCount"),
        F.when(post, F.col("a_OwnerUserId").try_cast("bigint")).alias("ownerUserId"),
        F.when(post, F.col("ms")).alias("ms"),
        F.when(post, month_of_text(F.col("a_CreationDate"))).alias("month"),
        F.when(post, F.col("tags")).alias("tags"),
    ))))


def questions_of(classified: DataFrame) -> DataFrame:
    """Canonical question rows (one per valid question line and tag)."""
    return classified.filter(F.col("kind") == "question").select(
        F.col("id").alias(S.QID),
        F.col("answerCount").alias(S.ANSWER_COUNT),
        F.col("acceptedAnswerId").alias(S.ACCEPTED_ANSWER_ID),
        F.col("viewCount").alias(S.VIEW_COUNT),
        F.explode("tags").alias(S.TAG),
        F.col("month").alias(S.MONTH),
        F.col("ms").alias(S.Q_TIMESTAMP),
        F.col("ownerUserId").alias(S.Q_OWNER),
    )


def answers_of(classified: DataFrame) -> DataFrame:
    """Canonical answer rows (one per valid answer line)."""
    return classified.filter(F.col("kind") == "answer").select(
        F.col("id").alias(S.AID),
        F.col("parentId").alias(S.PARENT_ID),
        F.col("month").alias(S.MONTH),
        F.col("ms").alias(S.A_TIMESTAMP),
        F.col("ownerUserId").alias(S.A_OWNER),
    )


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected row lines, unchanged, with the first problem found."""
    return classified.filter(F.col("kind") == "rejected").select(S.LINE, "reason")


def validation_summary(classified: DataFrame) -> DataFrame:
    """Line count per disposition; all five dispositions always present."""
    spark = classified.sparkSession
    counts = classified.groupBy(F.col("kind").alias("disposition")).agg(
        F.count(F.lit(1)).alias("lines"))
    every = spark.createDataFrame([(d,) for d in DISPOSITIONS], "disposition string")
    return (every.join(counts, "disposition", "left")
            .select("disposition", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines")))


def ingest_questions(lines: DataFrame) -> DataFrame:
    """Question rows of a dump (see :func:`questions_of`)."""
    return questions_of(classify_lines(lines))


def ingest_answers(lines: DataFrame) -> DataFrame:
    """Answer rows of a dump (see :func:`answers_of`)."""
    return answers_of(classify_lines(lines))


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Rejected lines of a dump (see :func:`rejects_of`)."""
    return rejects_of(classify_lines(lines))
