"""Quality rules whose limits follow the data instead of fixed cutoffs.

Every document gets a few ratios (symbols, capitals, repeated words, repeated lines,
word length). For each language and source a quantile sketch (KLL) of each ratio is
built; sketches merge, so those of a language are the merged sketches of its sources.
A document fails a rule when its ratio lies far outside the middle half of its own
group: above the upper quartile by ``FENCE`` times the distance between the quartiles,
or below the lower one for word length, which is compared on a log scale. Small groups borrow the limits of their
language, and small languages those of the whole table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm.words import GAP_CHARACTERS, read_table, save_step, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
REPEATED_PERCENT = 20
FENCE = 3.0
LEAST_GROUP = 200
SKETCH_SIZE = 200
#: Each ratio with the least distance between quartiles to assume, so that a group of
#: near-equal documents does not fail ordinary ones. With these, every rule has values to
#: reject that the ratio can take and the fixed rules let through. That of word length is on a log scale.
SPREADS = {"symbol_share": 0.02, "capital_share": 0.06, "repeat_share": 0.04, "line_share": 0.15, "word_length": 0.2}


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(starts: Column) -> Column:
    """How many words the windows at the sorted ``starts`` cover together."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1), at + WINDOW) - at))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _repeated_starts(windows: Column) -> Column:
    """Sorted places of the windows that occur more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda pairs, pair, k: F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))
    return _once(placed, lambda pairs: F.array_sort(F.transform(
        F.filter(pairs, lambda pair, k: F.when(k > 0, same(pairs, pair, k - 1)).otherwise(False) | same(pairs, pair, k + 1)),
        lambda pair: pair["i"])))


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more, first ones included."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    count = _once(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                  .otherwise(_once(_repeated_starts(w), _covered)))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(count)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each text and the ratios made from them."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, GAP_CHARACTERS, "")) > 0)
    counted = docs.select(
        "doc_id", "lang", "source",
        _once(split_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        F.length(F.translate(text, GAP_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        _once(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("of_lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "source", "of_words.n_words", "word_chars", "n_symbols", F.col("of_lines.repeated").alias("n_dup_lines"), "of_words.n_repeat_words",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"), share(F.col("n_capitals"), F.col("word_chars")).alias("capital_share"),
        share(F.col("of_words.n_repeat_words"), F.col("of_words.n_words")).alias("repeat_share"),
        share(F.col("of_lines.repeated"), F.col("of_lines.all")).alias("line_share"),
        share(F.col("word_chars"), F.col("of_words.n_words")).alias("word_length"))


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of every ratio per language and source."""
    by_source = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in SPREADS))
    merged = lambda *keys: by_source.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in SPREADS))

    def limits(sketches: DataFrame, name: str, *keys: str) -> DataFrame:
        def of(ratio: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.25, 0.75))
            if ratio == "word_length":
                low, high = F.ln(low), F.ln(high)
            reach = FENCE * F.greatest(high - low, F.lit(SPREADS[ratio]))
            ends = (low - reach, high + reach)
            least, most = map(F.exp, ends) if ratio == "word_length" else ends
            return F.struct(least.alias("low"), most.alias("high")).alias(ratio)
        return sketches.select(*keys, "n", F.struct(*map(of, SPREADS)).alias(name))

    own, of_lang, of_all = limits(by_source, "own", "lang", "source"), limits(merged("lang"), "of_lang", "lang"), limits(merged(), "of_all")
    parts = own.alias("o").join(of_lang.alias("l"), F.expr("o.lang <=> l.lang"))
    chosen = F.when(F.col("o.n") >= LEAST_GROUP, F.col("own")).when(F.col("l.n") >= LEAST_GROUP, F.col("of_lang")).otherwise(of_all.select("of_all").scalar())
    return parts.select(F.col("o.lang").alias("lang"), F.col("o.source").alias("source"), chosen.alias("limits"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed, kept and the adaptive rules it failed.

    base_failed marks texts of fewer than ten words and those with more than a fifth of
    their words in repeated windows; they do not shape the limits of their group. A null
    text counts as empty; a null language or source is a group of its own.
    """
    few = F.col("n_words") < LEAST_WORDS
    measured = save_step(measure(docs).withColumn("base_failed", few | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))))
    limits = save_step(group_limits(measured.filter("not base_failed")))
    joined = measured.alias("d").join(limits.alias("g"), F.expr("d.lang <=> g.lang and d.source <=> g.source"), "left")
    broken = F.array_compact(F.array(*(F.when(~F.col(r).between(F.col(f"limits.{r}.low"), F.col(f"limits.{r}.high")), F.lit(r)) for r in SPREADS)))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("failed_rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
