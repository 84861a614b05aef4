"""A straightforward single-machine statement of the dump ingest rules, for tests.

Python's expat-based XML parser is strict (undefined entities, repeated
attributes, a raw '<', cut lines and text after the element are errors), so it
serves as an independent check of the Spark ingest over small dumps.
"""

import datetime
import re
import xml.etree.ElementTree as ET

NO_TAG = "--no-tag--"
INTEGER = re.compile(r"-?[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
ROW_PREFIX = "".join(chr(i) for i in range(33))


def is_row_line(line):
    return line.lstrip(ROW_PREFIX).startswith("<row")


def cut_tags(raw):
    if raw is None or raw == "":
        return [NO_TAG]
    if len(raw) == 1:
        return None
    inner = raw[1:-1]
    if "><" not in inner:
        return [inner]
    pieces = inner.split("><")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces or [NO_TAG]


def _int(value, bits=64):
    if value is None or not INTEGER.fullmatch(value):
        return None
    n = int(value)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _ms(value):
    if value is None or not DATE.fullmatch(value):
        return None
    try:
        t = datetime.datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None
    return (t.replace(tzinfo=datetime.timezone.utc) - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) \
        // datetime.timedelta(milliseconds=1)


def classify(line):
    """(kind, question rows, answer row) of one dump line."""
    if not is_row_line(line):
        return "not_a_row", [], None
    try:
        element = ET.fromstring(line.strip(" \t\r\n"))
    except ET.ParseError:
        return "rejected", [], None
    if element.tag != "row":
        return "rejected", [], None
    at = element.attrib.get
    post_type = at("PostTypeId")
    if post_type is None or not INTEGER.fullmatch(post_type):
        return "rejected", [], None
    kind = int(post_type)
    if kind not in (1, 2):
        return "other_type", [], None
    ident, ms, owner = _int(at("Id")), _ms(at("CreationDate")), _int(at("OwnerUserId"))
    bad_owner = at("OwnerUserId") is not None and owner is None
    if kind == 1:
        answers, views, accepted = _int(at("AnswerCount")), _int(at("ViewCount"), 32), _int(at("AcceptedAnswerId"))
        tags = cut_tags(at("Tags"))
        if (ident is None or ms is None or answers is None or views is None or bad_owner
                or (at("AcceptedAnswerId") is not None and accepted is None) or tags is None):
            return "rejected", [], None
        month = at("CreationDate")[:7] + "-01"
        return "question", [(ident, answers, accepted, views, t, month, ms, owner) for t in tags], None
    parent = _int(at("ParentId"))
    if ident is None or parent is None or ms is None or bad_owner:
        return "rejected", [], None
    return "answer", [], (ident, parent, at("CreationDate")[:7] + "-01", ms, owner)
