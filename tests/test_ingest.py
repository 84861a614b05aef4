"""Dump ingest: the line cases, and whole dumps against a strict single-machine parser."""

import collections
import os

import pytest

from tagpulse.sources import dump
from tests import strict_dump_rules

# Dump lines made up for the test, in the site's format.
QUESTION = ('<row Id="812" PostTypeId="1" AcceptedAnswerId="840" CreationDate="2019-07-09T06:15:00.250" Score="-2" '
            'ViewCount="57" Body="How deep &amp;amp; how far?" OwnerUserId="61" Title="Echo" '
            'Tags="&lt;sonar&gt;&lt;tide-tables&gt;" AnswerCount="2" CommentCount="4" />')
ANSWER = ('<row Id="840" PostTypeId="2" ParentId="812" CreationDate="2020-12-31T23:59:59.999" '
          'Score="6" Body="" OwnerUserId="17" />')
UNANSWERED = ('<row Id="913" PostTypeId="1" CreationDate="2022-03-01T00:00:00.000" ViewCount="0" OwnerUserId="9" '
              'Tags="&lt;buoy&gt;" AnswerCount="0" />')


def _lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _questions(spark, *values):
    return [tuple(r) for r in dump.ingest_questions(_lines(spark, *values)).collect()]


def _answers(spark, *values):
    return [tuple(r) for r in dump.ingest_answers(_lines(spark, *values)).collect()]


def test_other_post_types_give_no_rows(spark):
    other = QUESTION.replace('PostTypeId="1"', 'PostTypeId="3"')
    assert _questions(spark, other) == []
    assert _questions(spark, QUESTION.replace('PostTypeId="1"', 'PostTypeId="7"')) == []
    assert dump.rejected_rows(_lines(spark, other)).count() == 0


def test_text_that_is_not_xml_gives_no_rows(spark):
    assert _questions(spark, "<row this is not xml") == []


def test_question_line(spark):
    assert _questions(spark, QUESTION) == [
        (812, 2, 840, 57, "sonar", "2019-07-01", 1562652900250, 61),
        (812, 2, 840, 57, "tide-tables", "2019-07-01", 1562652900250, 61)]


def test_unanswered_question_of_a_deleted_account(spark):
    assert _questions(spark, UNANSWERED) == [(913, 0, None, 0, "buoy", "2022-03-01", 1646092800000, 9)]
    deleted = UNANSWERED.replace('OwnerUserId="9"', 'OwnerDisplayName="someone"')
    assert _questions(spark, deleted) == [(913, 0, None, 0, "buoy", "2022-03-01", 1646092800000, None)]


def test_untagged_question(spark):
    untagged = UNANSWERED.replace('Tags="&lt;buoy&gt;"', "")
    assert [r[4] for r in _questions(spark, untagged)] == ["--no-tag--"]


def test_answer_line(spark):
    assert _answers(spark, QUESTION, ANSWER, UNANSWERED) == [(840, 812, "2020-12-01", 1609459199999, 17)]
    assert _questions(spark, ANSWER) == []


def test_row_line_selection(spark):
    lines = _lines(spark, '<?xml version="1.0" encoding="utf-8"?>', "<posts>", "", "   ",
                   "\t" + ANSWER, "  " + ANSWER, "</posts>", "<ROW Id='1'/>")
    assert [r[0] for r in dump.post_row_lines(lines).collect()] == ["\t" + ANSWER, "  " + ANSWER]


@pytest.mark.parametrize("kind", ['="1"', "='1'", '="001"', ' =\t"1"', '="&#49;"', '="0&#x31;"'])
def test_question_candidates_hold_every_question(spark, kind):
    line = QUESTION.replace('PostTypeId="1"', f"PostTypeId{kind}")
    lines = _lines(spark, line, ANSWER, None, "", "<posts>", QUESTION.replace('PostTypeId="1"', 'PostTypeId="11"'))
    assert [r[0] for r in dump.question_candidates(lines).collect()] == [line]
    assert _questions(spark, line) == _questions(spark, QUESTION)


# Unusual but well-formed dump lines, made up for the test.
UNUSUAL = [
    ANSWER.replace(" />", "><!-- moved > here </row> --></row>"),
    ANSWER.replace(" />", "> ParentId='5' </row>"),
    ANSWER.replace('Score="6"', 'größe="6"'),
    ANSWER.replace('Score="6"', "Score = '6'"),
]


@pytest.mark.parametrize("line", UNUSUAL)
def test_every_well_formed_line_is_read(spark, line):
    assert strict_dump_rules.classify(line)[0] == "answer"
    assert _answers(spark, line) == [(840, 812, "2020-12-01", 1609459199999, 17)]


# Deliberately broken dump lines, made up for the test.
BROKEN = [
    ANSWER[:40],                                                   # cut off
    QUESTION.replace(' ViewCount="57"', ""),                      # required attribute missing
    QUESTION.replace('ViewCount="57"', 'ViewCount="2147483648"'),  # beyond 32 bits
    QUESTION.replace('OwnerUserId="61"', 'OwnerUserId="x"'),        # non-numeric owner
    QUESTION.replace('OwnerUserId="61"', 'OwnerUserId=" 61"'),       # padded number
    QUESTION.replace("2019-07-09T06:15:00.250", "2019-07-09 06:15:00"),   # other date form
    QUESTION.replace("2019-07-09T06:15:00.250", "2019-02-30T06:15:00.250"),  # no such day
    ANSWER.replace('Score="6"', 'Note="a < b"'),                   # raw <
    ANSWER.replace('Score="6"', 'Note="x&nbsp;y"'),                # undefined entity
    ANSWER.replace('Id="840"', 'Id="840" Id="841"'),                  # repeated attribute
    QUESTION.replace('Tags="&lt;sonar&gt;&lt;tide-tables&gt;"', 'Tags="x"'),  # one-character tags
    ANSWER.replace('PostTypeId="2"', 'PostTypeId="two"'),
    ANSWER.replace(' PostTypeId="2"', ""),
    ANSWER + " trailing text",
    ANSWER.replace(" />", "></row> text </row>"),
    ANSWER.replace(' ParentId="812"', "").replace(" />", "> ParentId='5' </row>"),  # text is no attribute
    ANSWER.replace('ParentId="812"', 'parentid="812"'),              # attribute names are case-sensitive
]


@pytest.mark.parametrize("line", BROKEN)
def test_broken_lines_are_rejected_and_the_job_goes_on(spark, line):
    frame = _lines(spark, line, ANSWER)
    rejected = dump.rejected_rows(frame).collect()
    assert [r.value for r in rejected] == [line]
    assert rejected[0].reason
    assert _answers(spark, line, ANSWER) == [(840, 812, "2020-12-01", 1609459199999, 17)]


def test_other_types_are_never_rejected(spark):
    wiki = '<row Id="x" PostTypeId="4" CreationDate="bad" />'
    summary = {r.disposition: r.lines for r in
               dump.validation_summary(dump.classify_lines(_lines(spark, wiki, "<posts>"))).collect()}
    assert summary == {"not_a_row": 1, "question": 0, "answer": 0, "other_type": 1, "rejected": 0}


def _expected(lines):
    kinds = collections.Counter()
    questions, answers, rejected = [], [], []
    for line in lines:
        kind, q_rows, a_row = strict_dump_rules.classify(line)
        kinds[kind] += 1
        questions.extend(q_rows)
        if a_row:
            answers.append(a_row)
        if kind == "rejected":
            rejected.append(line)
    return kinds, questions, answers, rejected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dump_matches_strict_parser(spark, data_root, folder):
    lines = dump.read_dump_lines(spark, os.path.join(data_root, folder, "post_xml.parquet"), "parquet")
    kinds, questions, answers, rejected = _expected([r.value for r in lines.collect()])
    classified = dump.classify_lines(lines)
    summary = {r.disposition: r.lines for r in dump.validation_summary(classified).collect()}
    assert summary == {k: kinds.get(k, 0) for k in dump.DISPOSITIONS}
    got_questions = sorted(map(repr, (tuple(r) for r in dump.questions_of(classified).collect())))
    assert got_questions == sorted(map(repr, questions))
    got_answers = sorted(map(repr, (tuple(r) for r in dump.answers_of(classified).collect())))
    assert got_answers == sorted(map(repr, answers))
    assert sorted(r.value for r in dump.rejects_of(classified).collect()) == sorted(rejected)


def test_single_parse_in_plan(spark, data_root):
    lines = dump.read_dump_lines(spark, os.path.join(data_root, "odd", "post_xml.parquet"), "parquet")
    plan = dump.questions_of(dump.classify_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_dump_tag_month_stats_matches_plain_aggregation(spark, data_root):
    from tagpulse.plans import catalog
    folder = os.path.join(data_root, "odd")
    lines = [r.value for r in dump.read_dump_lines(spark, os.path.join(folder, "post_xml.parquet"), "parquet").collect()]
    _, questions, _, _ = _expected(lines)
    expected = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for qid, answers, accepted, views, tag, month, ms, owner in questions:
        m = expected[(tag, month)]
        m[0] += 1
        m[1] += answers
        m[2] += answers > 0
        m[3] += answers == 0
        m[4] += accepted is not None
        m[5] += views
    got = {(r.tag, r.month): list(r)[2:] for r in catalog.dump_tag_month_stats(spark, folder).collect()}
    assert got == dict(expected)
