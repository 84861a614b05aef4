"""I-Match fingerprints: hashes of a document's moderately common terms.

Terms in too many documents say nothing about a text, and those in very few are
often slips, so only terms inside a band of document frequency count. The distinct
terms of a text that lie in the band are sorted and hashed under several randomised
lexicons. Each lexicon is halved again and again at random, and the text is hashed by
the smallest of these subsets that still holds one of its terms; so short and long
texts alike keep most hashes when a part of them changes. Two fingerprints are as
alike as the share of lexicons under which their hashes agree.

The band is kept as a bit table over hashed terms, so its size is fixed whatever the
vocabulary, and looking up a term needs no join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagpulse.llm.words import read_table, save_step, split_words

LEXICONS = 20
SLOT_BITS = 20
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
LEAST_TERMS = 4
RANGES = 256
#: Ids chosen for each range; one of so many begins it, which makes the ranges even.
IDS_A_RANGE = 16


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_slots(text: Column) -> Column:
    """Distinct hashed terms of a text; A-Z count as a-z."""
    words = split_words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word).bitwiseAND((1 << SLOT_BITS) - 1).cast("int")))


def frequency_band(texts: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Column:
    """A constant array of 64-bit words whose bits are set for the terms in the band.

    A term is in the band when its share of the documents is; all documents count.
    """
    frequencies = texts.select(F.explode(term_slots(F.col("text"))).alias("slot")).groupBy("slot").agg(F.count("*").alias("n"))
    documents = texts.count()
    inside = frequencies.filter(F.col("n").between(documents * least_share, documents * most_share))
    bits = inside.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits"))
    by_place = dict(bits.collect())  # 2 ** (SLOT_BITS - 6) rows at most
    return F.from_json(F.lit(str([by_place.get(place, 0) for place in range(1 << (SLOT_BITS - 6))])), "array<bigint>")


def hashes_by_lexicon(text: Column, band: Column) -> Column:
    """One hash per lexicon; none at all for a text without terms.

    Texts with fewer than ``LEAST_TERMS`` terms in the band are hashed by all their terms.
    """
    in_band = lambda slot: F.call_function("shiftright", F.get(band, F.shiftright(slot, 6)), slot.bitwiseAND(63)).bitwiseAND(1) == 1

    def smallest_subset(hashed: Column) -> Column:
        same_top_bit = lambda h, low: (h == low) | (h.bitwiseAND(low) > h.bitwiseXOR(low))
        return _once(F.array_min(hashed), lambda low: F.xxhash64(F.filter(hashed, lambda h: same_top_bit(h, low))))

    def under_all(terms: Column) -> Column:
        lexicons = F.array(*map(F.lit, range(LEXICONS)))
        positive = lambda term, lexicon: F.shiftrightunsigned(F.xxhash64(term, lexicon), 1)
        hashes = F.transform(lexicons, lambda lexicon: _once(F.transform(terms, lambda t: positive(t, lexicon)), smallest_subset))
        return F.when(F.size(terms) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    chosen = lambda slots: _once(F.filter(slots, in_band), lambda inside: F.array_sort(F.when(F.size(inside) >= LEAST_TERMS, inside).otherwise(slots)))
    return _once(_once(term_slots(text), chosen), under_all)


def fingerprint_text(hashes: Column) -> Column:
    """The hashes as one string of eight hexadecimal digits per lexicon."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of lexicons with equal hashes, from 0 to 1; 1 for two texts without terms."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same))
    return F.when(F.greatest(F.size(one), F.size(other)) == 0, 1.0).otherwise(equal / F.lit(float(LEXICONS)))


def with_next(rows: DataFrame, column: str) -> DataFrame:
    """Add ``next``: the value of ``column`` in the row with the next larger doc_id.

    The row after the last is the first. Rows are dealt into ranges of ids, which begin at
    the smallest id and at ids chosen by a hash, and the first rows of each range also go
    to the range before it, so no task sees more than one range. Rows without an id count
    as the smallest; rows with equal ids follow each other in the order of the column.
    """
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = rows.groupBy(F.pmod(F.xxhash64("key"), F.lit(RANGES * IDS_A_RANGE)).alias("part")).agg(F.min("key").alias("least"), F.min_by("key", F.xxhash64("key", F.lit(1))).alias("some")).collect()
    starts = sorted({min((part["least"] for part in parts), default=0), *sorted(part["some"] for part in parts)[::IDS_A_RANGE]})
    bounds = F.array(*map(F.lit, starts)).cast("array<bigint>")
    ranged = rows.withColumns({"range": F.size(F.filter(bounds, lambda bound: bound <= F.col("key"))), "guard": F.lit(False)})
    guards = ranged.filter(F.col("key").isin(starts)).withColumns({
        "range": F.when(F.col("range") == 1, len(starts)).otherwise(F.col("range") - 1), "guard": F.lit(True)})
    ordered = Window.partitionBy("range").orderBy("guard", "key", column)
    return ranged.union(guards).withColumn("next", F.lead(column).over(ordered)).filter("not guard").drop("range", "guard", "key")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and the same text with its last quarter overwritten.

    The last quarter of a text's characters gives way to the first as many characters
    of the next document (all of them, if it has fewer). Returned per document: doc_id,
    n_chars, the edited text's SHA-256, both fingerprints, and how alike the document's
    fingerprint is to the edited text's and to the next document's. A null text counts
    as empty. Equal texts have equal fingerprints.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    band = frequency_band(texts)
    replaced = F.floor(F.length("text") / 4).cast("int")
    edited = with_next(texts, "text").select(
        "doc_id", "text", F.concat(F.substring("text", F.lit(1), F.length("text") - replaced), F.substring("next", F.lit(1), replaced)).alias("edited"))
    hashed = save_step(edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        hashes_by_lexicon(F.col("text"), band).alias("own"), hashes_by_lexicon(F.col("edited"), band).alias("changed")))
    return with_next(hashed, "own").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
