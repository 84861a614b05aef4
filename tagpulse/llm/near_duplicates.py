"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

Two documents are linked when their sets of word shingles overlap enough
(Jaccard similarity). Every element of a set ranks the signature's positions by a
permutation of its own, and a position keeps the lowest rank any element gives it;
since one element's ranks differ from each other, positions are filled evenly, the
estimate varies less than with independent hashes, and after a few ranks most
documents are complete and stop early. The permutations are ``a + rank * b`` modulo
a prime: any two positions get every pair of ranks equally often, which is all the
variance depends on.

Copies with equal sets first become one class. Classes that share a band of their
signatures are candidates; a candidate pair becomes a link only after comparing the
full sets. Links are found in two passes so that a bucket of n similar documents
costs about n comparisons instead of n * n:

1. the class of a bucket that comes first by a hash leads it. Each class is compared with
   one leader, that of most of its buckets, and the links are merged into groups;
2. every class that is still outside its bucket's largest group is compared with the
   classes of the bucket until a link joins it to that group, or with all of them if none
   does. Pairs inside a group need no test, as they are connected already, so no group
   differs from that of an all-pairs test. Similar classes meet in many buckets, so buckets
   with common classes become one as long as one task can hold it, and each set travels once;
   of larger buckets with the same classes one is enough.
   These comparisons run inside the tasks, and only links that join two groups leave them:
   fewer than the bucket has groups. A bucket too large for one task is cut into blocks.
   Each block is first compared with itself, which joins most of what belongs together;
   only classes that are still outside then meet the other blocks.

With 50 bands of 6 positions a pair of similarity 0.8 shares no band with probability
3e-7.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm.words import hash_words, mix, read_table, save_step, text_slices

BANDS, ROWS = 50, 6
POSITIONS = 307  # the first prime from BANDS * ROWS on
#: Shingles of the classes that are compared as one block, on average.
BLOCK_SHINGLES = 1 << 18
COLUMNS = 4096
#: So many classes of a block are compared first; each further part is twice as large.
FIRST_PART = 64
#: So many ids travel to the texts or sets (8 bytes each); if there are more, those are shuffled.
MOST_CARRIED_IDS = 4_000_000
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes: runs of ``width`` words, or all words if fewer."""
    words, counts = hash_words(texts)
    ends = np.cumsum(counts)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled + words[k:k + len(rolled)] * np.uint64(2 * k + 1))
    sets = []
    for end, n in zip(ends, counts):
        if n >= width:
            sets.append(np.unique(rolled[end - n:end - width + 1]))
        else:
            whole = np.zeros(min(n, 1), np.uint64)
            for word in words[end - n:end]:
                whole = mix(whole * np.uint64(31) + word)
            sets.append(whole)
    return sets


def superminhash(sets: list[np.ndarray], positions: int = POSITIONS) -> np.ndarray:
    """One signature row per set; equal positions estimate the Jaccard similarity."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    signature = np.full((len(sets), positions), _UNSET)
    flat = signature.reshape(-1)
    owner, element = np.repeat(np.arange(len(sets)), sizes), np.concatenate([np.empty(0, np.uint64), *sets])
    spread = mix(element)
    place = (spread % np.uint64(positions)).astype(np.int64)
    step = (mix(spread) % np.uint64(positions - 1)).astype(np.int64) + 1
    unfinished = np.flatnonzero(sizes)
    for rank in range(positions):
        if not len(unfinished):
            break
        tie_break = mix(spread + np.uint64(rank)) >> np.uint64(10)
        np.minimum.at(flat, owner * positions + place, tie_break | np.uint64(rank << 54))
        still = (signature[unfinished] == _UNSET).any(axis=1)
        if not still.all():
            active = np.zeros(len(sets), bool)
            active[unfinished[still]] = True
            unfinished, keep = unfinished[still], active[owner]
            owner, spread, place, step = owner[keep], spread[keep], place[keep], step[keep]
        place = (place + step) % positions
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + signature[:, row:BANDS * ROWS:ROWS])
    return keys.view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _describe(width: int):
    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy()):
                part = batch.iloc[first:end]
                sets = shingle_sets(part["text"], width)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets],
                    "set_key": [_set_key(s) for s in sets], "bands": list(_band_keys(superminhash(sets)))})
    return run


def _collect_sets(width: int):
    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"].to_numpy()):
                sets = shingle_sets(batch["text"].iloc[first:end], width)
                yield pd.DataFrame({"set_key": [_set_key(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})
    return run


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it reaches.

    A distributed union-find: each round hooks every node, and all its smaller
    neighbours, to the smallest of them, then follows each hook one step further,
    until every node hangs directly on its root.
    """
    edges = save_step(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                      .filter("node != low").distinct())
    while True:
        hooks = edges.groupBy("node").agg(F.min("low").alias("root"))
        moved = (edges.join(hooks, "node").filter("low != root").select(F.col("low").alias("node"), F.col("root").alias("low")))
        further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = hooks.join(further, "root", "left")
        changed = F.col("next").isNotNull()
        rewired = save_step(jumped.select("node", F.coalesce("next", "root").alias("low"), changed.alias("changed"))
                            .union(moved.select("node", "low", F.lit(True))).groupBy("node", "low").agg(F.max("changed").alias("changed")))
        edges = rewired.select("node", "low")
        if rewired.filter("changed").isEmpty():
            roots = edges.select("node", F.col("low").alias("root"))
            return roots.union(roots.select("root", "root").distinct())


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    of_both = F.size("a_set") + F.size("b_set") - shared
    percent = round(similarity * 100)
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * shared >= percent * of_both).select("a", "b")


def _shared_counts(these: list[np.ndarray], those: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``these`` shares with each of ``those``."""
    elements = np.unique(np.concatenate(these))
    place = [np.searchsorted(elements, s) for s in these]
    other = [np.searchsorted(elements, t[np.isin(t, elements)]) for t in those]
    counts = np.zeros((len(these), len(those)), np.float32)
    for start in range(0, len(elements), COLUMNS):
        inside = lambda places: [p[(p >= start) & (p < start + COLUMNS)] - start for p in places]
        sides = []
        for places in map(inside, (place, other)):
            marks = np.zeros((len(places), COLUMNS), np.float32)
            marks[np.repeat(np.arange(len(places)), [len(p) for p in places]), np.concatenate(places)] = 1
            sides.append(marks)
        counts += sides[0] @ sides[1].T
    return counts


def _joining_links(outside, members, largest: int, percent: int) -> list[tuple[int, int]]:
    """Links between ``outside`` and ``members`` that join every two groups which any of their links join.

    A class that has reached the group ``largest`` is compared no further: what else it is
    linked with is compared with that group on its own account.
    """
    _, group = np.unique([largest, *(x["root"] for x in outside), *(x["root"] for x in members)], return_inverse=True)
    own, other = group[1:len(outside) + 1], group[len(outside) + 1:]
    joined = np.arange(len(group))
    these, those = ([np.asarray(x["shingles"]) for x in side] for side in (outside, members))
    links, first, last = [], 0, FIRST_PART
    while first < len(those) and len(rest := np.flatnonzero(joined[own] != joined[group[0]])):
        left, right = [these[i] for i in rest], those[first:last]
        shared = _shared_counts(left, right).astype(np.int64)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
        for i, near in zip(rest, 100 * shared >= percent * (sizes - shared)):
            found = first + np.flatnonzero(near)
            reached, at = np.unique(joined[other[found]], return_index=True)
            links += [(outside[i]["rep"], members[j]["rep"]) for j in found[at[reached != joined[own[i]]]]]
            joined[np.isin(joined, reached)] = joined[own[i]]
        first, last = last, 3 * last - 2 * first
    return links


def _compare_blocks(similarity: float):
    percent = round(similarity * 100)

    def run(batches):
        for batch in batches:
            for outside, members, largest in zip(batch["outside"], batch["members"], batch["largest"]):
                yield pd.DataFrame(_joining_links(outside, members, largest, percent), columns=["a", "b"], dtype="int64")
    return run


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, rep, leader, n_shingles) of the classes in buckets that hold several.

    Most buckets hold one class. Both uses of the rows read the same columns and leave out
    the same rows, so that Spark shuffles them once.
    """
    in_bands = classes.filter("rep is not null").select("rep", F.explode("bands").alias("bucket")).filter("bucket is not null").repartition("bucket")
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("rep", F.xxhash64("rep")).alias("leader")).filter("n > 1").drop("n")
    return in_bands.join(shared, "bucket").join(classes.select("rep", "n_shingles"), "rep")


def _split_buckets(grouped: DataFrame, tested: DataFrame) -> DataFrame:
    """(bucket, largest, shingles) of the buckets with several groups, once for the same classes.

    A bucket of two classes that are a pair of ``tested`` is done.
    """
    same = [F.bit_xor(F.xxhash64("rep", F.lit(seed))).alias(f"same{seed}") for seed in (1, 2)]
    sizes = grouped.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("rep").alias("a"), F.max("rep").alias("b"), *same)
    buckets = sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"),
        F.min("a").alias("a"), F.max("b").alias("b"), F.bit_xor("same1").alias("same1"), F.bit_xor("same2").alias("same2")).filter("groups > 1")
    once = buckets.groupBy("same1", "same2", "n", "a", "b").agg(F.min(F.struct("bucket", "largest", "shingles")).alias("first"))
    return once.join(tested.withColumn("n", F.lit(2).cast("long")), ["a", "b", "n"], "left_anti").select("first.*")


def _split_members(members: DataFrame, groups: DataFrame, tested: DataFrame) -> DataFrame:
    """(bucket, rep, n_shingles, root, largest, shingles) of the classes in buckets with several groups."""
    grouped = members.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("bucket", "rep", "n_shingles", F.coalesce("root", "rep").alias("root"))
    return save_step(grouped.join(_split_buckets(grouped, tested), "bucket"))


def _merge_buckets(split: DataFrame, tested: DataFrame) -> DataFrame:
    """The rows of ``_split_members`` with buckets that share classes, also through others, made one.

    Buckets stay apart where all of them together are more than a block.
    """
    first = split.groupBy("bucket").agg(F.min("rep").alias("b"))
    merged = connected_groups(split.select("bucket", F.col("rep").alias("a")).join(first, "bucket").select("a", "b"))
    rows = split.select("bucket", "rep", "n_shingles", "root").join(merged.select(F.col("node").alias("rep"), F.col("root").alias("merged")), "rep")
    small = (rows.select("merged", "rep", "n_shingles").distinct().groupBy("merged").agg(F.sum("n_shingles").alias("shingles"))
             .filter(F.col("shingles") <= BLOCK_SHINGLES).select("merged", F.col("merged").alias("one")))
    rows = save_step(rows.join(small, "merged", "left").select(F.coalesce("one", "bucket").alias("bucket"), "rep", "n_shingles", "root").distinct())
    return save_step(rows.join(_split_buckets(rows, tested), "bucket"))


def _carried(ids: DataFrame) -> DataFrame:
    """``ids``, saved, to be sent to the rows of a join unless there are too many."""
    return F.broadcast(ids) if ids.count() <= MOST_CARRIED_IDS else ids


def _links_outside(split: DataFrame, sets: DataFrame, similarity: float, across: bool) -> DataFrame:
    """Links that join classes outside their bucket's largest group, from the rows of ``_split_members``.

    Each block of a bucket is compared with itself or, with ``across``, with all blocks.
    """
    block = F.pmod(F.xxhash64("rep"), F.ceil(F.col("in_bucket") / BLOCK_SHINGLES))
    needed = sets.select("rep", "shingles").join(_carried(save_step(split.select("rep").distinct())), "rep", "left_semi")
    full = split.withColumnRenamed("shingles", "in_bucket").join(needed, "rep").withColumn("block", block)
    in_blocks = lambda rows, name: rows.groupBy("bucket", "block", "largest").agg(F.collect_list(F.struct("rep", "root", "shingles")).alias(name))
    members = in_blocks(full, "members")
    if across:
        pairs = in_blocks(full.filter("root != largest"), "outside").drop("block", "largest").join(members, "bucket")
    else:
        pairs = members.withColumn("outside", F.expr("filter(members, m -> m.root != largest)")).filter("size(outside) > 0")
    return save_step(pairs.select("outside", "members", "largest").mapInPandas(_compare_blocks(similarity), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: n_shingles, component_id and kept.

    component_id is the smallest doc_id that links reach, the document's own
    included; the document with that id is kept. Texts without words (null or empty)
    link with nothing. Rows with equal ids and texts are equal rows of the result;
    rows without an id take part, are never chosen to stand for a group that has an
    id, and come back with kept true only if nothing with an id is in their group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = save_step(texts.mapInPandas(_describe(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    classes = save_step(described.filter("set_key is not null and doc_id is not null").groupBy("set_key")
                        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands")))
    members = save_step(_shared_buckets(classes))

    candidates = members.select("rep").distinct().join(classes.select("rep", "set_key"), "rep")
    ids = save_step(candidates.select(F.col("rep").alias("doc_id")).distinct())
    candidate_texts = texts.join(_carried(ids), "doc_id", "left_semi")
    sets = save_step(candidate_texts.mapInPandas(_collect_sets(shingle_words), "set_key binary, shingles array<long>")
                     .join(candidates, "set_key").groupBy("rep", "set_key").agg(F.first("shingles").alias("shingles")))

    led = members.filter("rep != leader").groupBy("rep", "leader").agg(F.count("*").alias("n")).groupBy("rep").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    to_leader = save_step(led.select(F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b")).distinct())
    links = save_step(_verified(to_leader, sets, similarity))
    groups = connected_groups(links)

    split = _merge_buckets(_split_members(members, groups, to_leader), to_leader)
    for across in (False, True):
        more = _links_outside(split, sets, similarity, across)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_groups(links)
        large = split.filter(F.col("shingles") > BLOCK_SHINGLES).select("bucket", "rep", "n_shingles")
        if across or large.isEmpty():
            break
        split = _split_members(large, groups, to_leader)

    of_class = classes.select("set_key", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("set_key", F.coalesce("root", "rep").alias("root"))
    return described.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of two words and similarity 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8)
