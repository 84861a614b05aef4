"""Durations spelled in English for people reading latency reports.

``5400000`` ms reads ``1 hour and 30 minutes``. Units run from weeks down to
milliseconds (never months or years, whose length varies); zero units are
skipped; a unit is singular only for exactly 1; a negative duration signs every
part (``-1 hours``); zero is ``0 milliseconds``; null stays null. Arithmetic is
exact 64-bit integer division, so long delays spell correctly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names (singular) and their length in milliseconds, largest first.
UNITS = [
    ("week", 604_800_000),
    ("day", 86_400_000),
    ("hour", 3_600_000),
    ("minute", 60_000),
    ("second", 1_000),
    ("millisecond", 1),
]


def _div(a: Column, b: int) -> Column:
    # Integral division truncating toward zero, like the remainder below.
    return F.call_function("div", a, F.lit(b))


def spell_duration(ms: Column) -> Column:
    """English text for a duration in milliseconds (a bigint Column)."""
    ms = ms.cast("bigint")
    parts = []
    outer = None
    for name, size in UNITS:
        within = ms if outer is None else (ms % F.lit(outer))
        amount = _div(within, size)
        parts.append(
            F.when(
                amount != 0,
                F.concat(amount.cast("string"), F.lit(" "),
                         F.when(amount == 1, F.lit(name)).otherwise(F.lit(name + "s"))),
            )
        )
        outer = size
    present = F.array_compact(F.array(*parts))
    n = F.size(present)
    text = (
        F.when(n == 0, F.lit("0 milliseconds"))
        .when(n == 1, F.element_at(present, 1))
        .otherwise(F.concat(F.array_join(F.slice(present, F.lit(1), n - F.lit(1)), ", "),
                            F.lit(" and "), F.element_at(present, -1)))
    )
    return F.when(ms.isNotNull(), text)
