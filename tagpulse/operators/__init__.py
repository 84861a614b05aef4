"""Analytics over canonical question and answer rows.

Each function takes and returns lazy DataFrames and can be chained with
``DataFrame.transform``. Modules: :mod:`activity` (counts per tag and month),
:mod:`trends` (gap-filled series, shares, leaderboards), :mod:`latency`
(time to first and accepted answer), :mod:`community` (who answers),
:mod:`quality` (consistency checks on loaded posts) and :mod:`order_stats`
(skew-safe exact quantiles and top-k per group).
"""
