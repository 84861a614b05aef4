"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class given the two words before, times that
of the word within its class. The most frequent words (and the end of a text) are
classes of their own; all other words share classes by their last letters. The class
softmax has a weight per class for the word before, the word before that (a skip
feature) and the hashed pair of both. It knows context words only by class, so the corpus
comes down to a bounded table of counts per context and class, and each gradient step over
the whole corpus is one pass over that table, split among the executors.

Within a shared class, words follow their smoothed counts, and all unseen words together
count as one word seen zero times. Every pair of neighbouring words that was seen in
training, and neither of which has a class of its own, adds a feature of its own, so their
number grows with the corpus. Their weights have a closed form: the model expects a pair as
often as it was seen, less ``DISCOUNT``, and the rest goes to all words of the class by
their counts. The pairs of all texts are dealt by their first word; one task counts those
of its share and scores them. No first word has much more than a hundredth of them, as the
most frequent words have classes of their own.

Counts of single words have no bound either: frequent ones travel with the tasks, and the
others are joined. They are never the second word of a pair feature, which keeps the
probabilities of all words that may follow at a sum of 1.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm.words import find_words, join_counted, mix, read_table, save_step, stable_part, text_slices

CLASSES = 128
OWN_CLASS = 96
PAIR_SLOTS = 2048
STEPS = 12
RATE = 0.67
CARRIED_WORDS = 1 << 16
DISCOUNT, PRIOR = 0.75, 1.0
#: Tokens for each share of the pairs, and the least number of shares, which keeps small clusters busy.
SHARE_TOKENS, LEAST_SHARES = 1 << 21, 64
CODE_BITS, SHARED_BITS = 17, 5
HELD_OUT, PARTS = 2, 7
END = np.uint64(0x656E64)


def token_stream(texts, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, class) of every word and of the end mark after each text.

    ``own`` holds the sorted hashes of the words with a class of their own.
    """
    words = find_words(texts)
    last, before = words.text[words.ends - 1].astype(np.int64), words.text[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
    at_end = np.cumsum(words.counts)
    hashes = np.insert(words.hashes, at_end, END)
    ending = np.insert((31 * last + before) % (CLASSES - OWN_CLASS), at_end, 0)
    place = np.minimum(np.searchsorted(own, hashes), max(len(own) - 1, 0))
    classes = np.where(own[place] == hashes, place, OWN_CLASS + ending) if len(own) else OWN_CLASS + ending
    return np.repeat(np.arange(len(words.counts)), words.counts + 1), hashes, classes


def context_cells(owner: np.ndarray, classes: np.ndarray, end_class: int) -> np.ndarray:
    """Each token's cell (class two before, class before, class) in the context table."""
    before = np.concatenate(([end_class], classes[:-1]))
    earlier = np.concatenate(([end_class], before[:-1]))
    earlier[np.diff(owner, prepend=-1) > 0] = end_class
    return (earlier * CLASSES + before) * CLASSES + classes


def _pair_slots() -> np.ndarray:
    return np.arange(CLASSES * CLASSES) * 40503 % 65521 % PAIR_SLOTS


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log probability of every class in each context; rows of ``weights`` are features."""
    earlier, before = np.divmod(contexts, CLASSES)
    scores = weights[0] + weights[1 + before] + weights[1 + CLASSES + earlier] + weights[1 + 2 * CLASSES + _pair_slots()[contexts]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_classes(cells: DataFrame) -> np.ndarray:
    """Feature weights after ``STEPS`` gradient steps over all counts (cell, n).

    Each task returns what its share of the contexts observes and expects per feature;
    their difference is the gradient, scaled for each weight by how much it has to go on.
    """
    n_features = 1 + 2 * CLASSES + PAIR_SLOTS
    weights = np.zeros((n_features, CLASSES))
    if cells.isEmpty():
        return weights
    shares = save_step(cells.coalesce(4))

    def run_with(now: np.ndarray):
        def run(batches):
            rows = pd.concat([pd.DataFrame({"cell": np.empty(0, np.int64), "n": np.empty(0, np.int64)}), *batches])
            contexts, place = np.unique(rows["cell"].to_numpy(np.int64) // CLASSES, return_inverse=True)
            seen = np.zeros((len(contexts), CLASSES))
            seen[place, rows["cell"].to_numpy(np.int64) % CLASSES] = rows["n"]
            expected = np.exp(class_log_probabilities(now, contexts)) * seen.sum(axis=1, keepdims=True)
            earlier, before = np.divmod(contexts, CLASSES)
            sums = np.zeros((2, *now.shape))
            for side, values in enumerate((seen, expected)):
                sums[side, 0] = values.sum(axis=0)
                for rows_of in (1 + before, 1 + CLASSES + earlier, 1 + 2 * CLASSES + _pair_slots()[contexts]):
                    order = np.argsort(rows_of, kind="stable")
                    firsts = np.flatnonzero(np.diff(rows_of[order], prepend=-1))
                    if len(firsts):
                        sums[side, rows_of[order][firsts]] = np.add.reduceat(values[order], firsts, axis=0)
            yield pd.DataFrame({"sums": [sums.astype(np.float32).tobytes()]})
        return run

    for _ in range(STEPS):
        parts = shares.mapInPandas(run_with(weights), "sums binary").collect()
        seen, expected = sum(np.frombuffer(row["sums"], np.float32).astype(float) for row in parts).reshape(2, *weights.shape)
        weights = weights + RATE * (seen - expected) / (seen + expected + 1)
    return weights


def list_pairs(carried: "CarriedWords", shares: int):
    """For mapInPandas over (text_key, learn, text): the pairs of neighbouring words of each share.

    Every row has the pairs of many texts, with their number in each. A pair is one number:
    a hash of the first word, then the code of the second.
    """
    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy()):
                owner, hashes, classes = token_stream(batch["text"].iloc[first:end], carried.own)
                begins = np.diff(owner, prepend=-1) > 0
                before = np.where(begins, END, np.roll(hashes, 1))
                shared = (classes >= OWN_CLASS) & (np.where(begins, carried.end_class, np.roll(classes, 1)) >= OWN_CLASS)
                place, known = carried.find(hashes[shared])
                before = mix(before[shared] + np.uint64(1))
                pairs = before >> np.uint64(CODE_BITS) << np.uint64(CODE_BITS) | np.where(known, place, CARRIED_WORDS + classes[shared]).astype(np.uint64)
                share = ((before >> np.uint64(CODE_BITS)) % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                bounds = np.searchsorted(share[order], np.arange(shares + 1))
                keys, learn, owner = batch["text_key"].to_numpy()[first:end], batch["learn"].to_numpy(bool)[first:end], owner[shared][order]
                rows = []
                for number in np.flatnonzero(np.diff(bounds)):
                    part = slice(bounds[number], bounds[number + 1])
                    texts, counts = np.unique(owner[part], return_counts=True)
                    rows.append((number, keys[texts], learn[texts], counts.astype(np.int32), pairs[order[part]].tobytes()))
                yield pd.DataFrame(rows, columns=["share", "text_keys", "learn", "counts", "pairs"])
    return run


class CarriedWords:
    """The most frequent words: their hashes in order, classes and probabilities within their class."""

    def __init__(self, words: pd.DataFrame):
        self.own = np.sort(words["word"].to_numpy(np.int64)[:OWN_CLASS].view(np.uint64))
        end_at = int(np.searchsorted(self.own, END))
        self.end_class = end_at if end_at < len(self.own) and self.own[end_at] == END else OWN_CLASS
        by_word = words.assign(key=words["word"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
        self.hashes, self.counts = by_word["key"].to_numpy(np.uint64), by_word["n"].to_numpy(float)
        self.classes = OWN_CLASS + by_word["ending"].to_numpy(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the carried ones, and whether it is one of them."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return place, self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)


def pair_log_ratios(pairs: np.ndarray, learn: np.ndarray, carried: CarriedWords, log_sizes: np.ndarray) -> np.ndarray:
    """By how much (log10) each pair's first word changes the probability of the second within its class."""
    code = (pairs & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
    known = code < CARRIED_WORDS
    word = np.where(known, code, 0)
    classes = np.where(known, carried.classes[word] if len(carried.classes) else 0, code - CARRIED_WORDS)
    context = pairs >> np.uint64(CODE_BITS) << np.uint64(SHARED_BITS) | (classes - OWN_CLASS).astype(np.uint64)
    _, pair_at = np.unique(pairs, return_inverse=True)
    contexts, context_at = np.unique(context, return_inverse=True)
    seen = np.bincount(pair_at, learn & known)
    total = np.bincount(context_at, learn & known)
    # Each pair seen counts once for its context, at its first place.
    firsts = np.zeros(len(pairs), bool)
    firsts[np.unique(pair_at, return_index=True)[1]] = True
    distinct = np.bincount(context_at, firsts & (seen[pair_at] > 0), len(contexts))
    probability = (carried.counts[word] + 1) / 10 ** log_sizes[classes] if len(carried.counts) else np.ones(len(pairs))
    own = np.maximum(seen[pair_at] - DISCOUNT, 0) * known / probability
    return np.log10((own + DISCOUNT * distinct[context_at] + PRIOR) / (total[context_at] + PRIOR))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under smoothed word counts.

    Both are learned from the rows of ``docs`` for which ``learn`` is true. Returned per row:
    doc_id, n_tokens (words and the end mark), n_known (tokens
    seen in training), train_tokens, base_score and score. A null text counts as empty and has
    the end mark alone. Repeated rows are learned from and returned as often as they come.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training, nothing = docs.filter("learn"), np.empty(0, np.uint64)

    def count_words(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy(), 16 << 20):
                _, hashes, classes = token_stream(batch["text"].iloc[first:end], nothing)
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "ending": classes[at] - OWN_CLASS, "n": n})

    counts = save_step(training.select("text").mapInPandas(count_words, "word long, ending int, n long").groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    carried = CarriedWords(counts.orderBy(F.desc("n"), "word").limit(CARRIED_WORDS).toPandas())
    own = carried.own

    def count_contexts(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy(), 16 << 20):
                owner, _, classes = token_stream(batch["text"].iloc[first:end], own)
                n = np.bincount(context_cells(owner, classes, carried.end_class), minlength=CLASSES ** 3)
                cells = np.flatnonzero(n)
                yield pd.DataFrame({"cell": cells, "n": n[cells]})

    weights = train_classes(save_step(training.select("text").mapInPandas(count_contexts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))))

    # Tokens and distinct words per class, for the words within it.
    in_class = np.zeros((2, CLASSES))
    for row in counts.filter(~F.col("word").isin(own.view(np.int64).tolist())).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        in_class[:, OWN_CLASS + row["ending"]] = row["n"], row["words"]
    if len(own):
        in_class[0, :len(own)] = carried.counts[carried.find(own)[0]]
    single = np.arange(CLASSES) < len(own)
    log_sizes = np.log10(np.where(single, in_class[0] + 1, in_class.sum(axis=0) + 1))

    def score(batches):
        table = (class_log_probabilities(weights, np.arange(CLASSES * CLASSES)) / np.log(10) - log_sizes).astype(np.float32).reshape(-1)
        log_counts = np.log10(carried.counts + 1)
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy()):
                owner, hashes, classes = token_stream(batch["text"].iloc[first:end], own)
                place, known = carried.find(hashes)
                total = lambda values: np.bincount(owner, values, end - first)
                rare = np.split(hashes[~known].view(np.int64), np.cumsum(np.bincount(owner[~known], minlength=end - first))[:-1])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:end].array, "text_key": batch["text_key"].iloc[first:end].array,
                    "n_tokens": np.bincount(owner, minlength=end - first), "n_frequent": total(known).astype(int),
                    "of_frequent": total(np.where(known, log_counts[place] if len(log_counts) else 0.0, 0.0)),
                    "of_context": total(table[context_cells(owner, classes, carried.end_class)]), "rare": rare})

    def score_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.concatenate(rows["counts"].to_numpy()).astype(np.int64)
        ratios = pair_log_ratios(np.frombuffer(b"".join(rows["pairs"]), np.uint64), np.repeat(np.concatenate(rows["learn"].to_numpy()).astype(bool), counts), carried, log_sizes)
        return pd.DataFrame({"text_key": np.concatenate(rows["text_keys"].to_numpy()), "of_pairs": np.add.reduceat(ratios, np.cumsum(counts) - counts)})

    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_tokens long, n_frequent long, of_frequent double, of_context double, rare array<long>"
    scored = save_step(keyed.select("doc_id", "text", "text_key").mapInPandas(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    of_rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("of_rare"))

    shares = max(LEAST_SHARES, totals["tokens"] // SHARE_TOKENS)
    pairs = keyed.select("text", "text_key", "learn").mapInPandas(list_pairs(carried, shares), "share long, text_keys array<long>, learn array<boolean>, counts array<int>, pairs binary")
    sums = pairs.groupBy("share").applyInPandas(score_pairs, "text_key long, of_pairs double").groupBy("text_key").agg(F.sum("of_pairs").alias("of_pairs"))
    # Copies of a text have the same pairs, whose sums lie together under the text's key.
    of_text = save_step(scored.groupBy("text_key").agg(F.count("*").alias("copies")).join(sums, "text_key", "left")
                        .select("text_key", "copies", (F.coalesce("of_pairs", F.lit(0.0)) / F.col("copies")).alias("of_pairs")))

    log_seen = F.col("of_frequent") + F.coalesce("of_rare", F.lit(0.0))
    tokens, words = totals["tokens"], totals["words"]
    return join_counted(scored.drop("rare"), of_text, ["text_key"], "copies").join(of_rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (log_seen - F.col("n_tokens") * F.lit(float(np.log10(tokens + words + 1)))).alias("base_score"),
        (log_seen + F.col("of_context") + F.col("of_pairs")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those that are not held out."""
    held_out = F.coalesce(stable_part(F.col("doc_id"), PARTS) == HELD_OUT, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
