"""Cutting a post's raw tag text into its list of tags.

Sites store tags as ``<a><b>``; newer dumps use ``|a|b|``. The first and last
characters are removed whatever they are, and the rest is split on ``><``.
Trailing empty pieces are dropped, other empty pieces are empty tags, and case,
spaces and Unicode are kept exactly.

    ``<a><b>`` -> [a, b]      ``|a|b|`` -> [a|b]      ``<>`` -> ['']
    ``<a><>``  -> [a]         ``<><>``  -> [--no-tag--]
    null or '' -> [--no-tag--]                        ``x`` -> null (unusable)
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.schema import NO_TAG

_SEPARATOR = "><"
# One or more separators at the very end of the text (\z: no line-end leniency).
_TRAILING_SEPARATORS = r"(><)+\z"


def tag_array(raw: Column) -> Column:
    """Array of tags for raw tag text; null when the text is a single character."""
    n = F.length(raw)
    inner = raw.substr(F.lit(2), n - F.lit(2))
    stripped = F.regexp_replace(inner, _TRAILING_SEPARATORS, "")
    no_tag = F.array(F.lit(NO_TAG))
    return (
        F.when(raw.isNull() | (n == 0), no_tag)
        .when(n == 1, F.lit(None).cast("array<string>"))
        .when(~inner.contains(_SEPARATOR), F.array(inner))
        .when(stripped == "", no_tag)
        .otherwise(F.split(stripped, _SEPARATOR, -1))
    )
