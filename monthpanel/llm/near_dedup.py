"""Near-duplicate texts from bottom-k sketches of their word shingles."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.batches import map_texts
from monthpanel.llm.components import connected_components
from monthpanel.llm.shingles import shingle_hashes, word_hashes
from monthpanel.plans.common import materialise

RUN, SHORT_RUN, SHORT, TINY = 4, 2, 15, 10
PART = 0.3  # of the range of hashes: enough to tell most texts that are like no other
PARITY_WORDS = 8  # of 64 bits
CHUNK_BYTES = 2 << 20  # the shingles of a chunk take ten times its size


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), pa.int64()))


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each value of the shingles' lowest bits, whether an odd number of them has it.

    Two sets differ in at least as many shingles as these bits differ.
    """
    odd = np.bincount(shingles & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``parity`` and ``shingles``: the sorted distinct shingle hashes of each whole text."""
    def work(texts: list[str]) -> list[pa.Array]:
        whole = [np.unique(shingle_hashes(word_hashes(t), size).view(np.int64)) for t in texts]
        return [pa.array([len(s) for s in whole], pa.int64()), _lists([parity(s) for s in whole]), _lists(whole)]

    return map_texts(docs, "id", "text", work, "n_shingles long, parity array<long>, shingles array<long>", CHUNK_BYTES)


def set_digests(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (a digest of the whole set) and ``part`` (its hashes in the lowest ``PART`` of their range)."""
    end = int(PART * 2 ** 64) - 2 ** 63

    def work(texts: list[str]) -> list[pa.Array]:
        whole = [np.unique(shingle_hashes(word_hashes(t), size).view(np.int64)) for t in texts]
        return [pa.array([len(s) for s in whole], pa.int64()), pa.array([sha256(s).hexdigest() for s in whole], pa.string()),
                _lists([s[:np.searchsorted(s, end)] for s in whole])]

    return map_texts(docs, "id", "text", work, "n_shingles long, same string, part array<long>", CHUNK_BYTES)


def linkable(sets: DataFrame, shingles: str, percent: int) -> DataFrame:
    """The ``id`` of sets that can have a link, judged by the hashes in the column ``shingles``.

    A set with a link shares ``percent`` of its shingles with one other set, so
    at most the rest of them can be in no other set at all.
    """
    alone = (sets.select("id", F.explode(shingles).alias("value")).groupBy("value")
             .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
             .groupBy("id").agg(F.count(F.lit(1)).alias("alone")))
    return (sets.select("id", "n_shingles").distinct().join(alone, "id", "left")
            .where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)).select("id"))


def sketch_keys(sketch: Column, n_shingles: Column) -> Column:
    """The keys of a sketch: one for each ``RUN`` values that follow each other in it.

    Values next to each other in the union of two sets are next to each other in
    both, so similar sets have keys in common while sets that merely share a
    passage rarely do.  In small sets a single difference can break every run.
    Sets of up to ``SHORT`` shingles have keys for shorter runs too, and those of
    up to ``TINY`` have one for the whole set and for the set without each of its
    shingles, which sets with one difference always share.
    """
    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(sketch) - length + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(sketch, start, length)))

    without = F.transform(sketch, lambda gone: F.xxhash64(F.lit("set"), F.filter(sketch, lambda value: value != gone)))
    whole = F.array(F.xxhash64(F.lit("set"), sketch))
    return F.array_distinct(F.when(n_shingles <= TINY, F.concat(runs(RUN), runs(SHORT_RUN), whole, without))
                            .when(n_shingles <= SHORT, F.concat(runs(RUN), runs(SHORT_RUN))).otherwise(runs(RUN)))


def union_estimate(a: Column, b: Column, k: int) -> Column:
    """Estimated Jaccard similarity: the share of the union's k smallest values that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, k)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def likely_links(pairs: DataFrame, low: DataFrame, percent: int, k: int) -> DataFrame:
    """The pairs (``id``, ``head``) as ``a`` < ``b``, without those whose sketches put them four standard deviations too low."""
    least = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / k) ** 0.5
    return (pairs.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
            .join(low.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(low.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
            .where(union_estimate(F.col("x"), F.col("y"), k) >= least).select("a", "b"))


def confirmed_links(sets: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets reach a similarity of ``percent``."""
    both = (likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("common"),
                    (F.size("x") + F.size("y")).cast("long").alias("total")))
    linked = both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")
    return materialise(sets.sparkSession, linked, "near_links")


def pairs_between_groups(lists: DataFrame, roots: DataFrame, percent: int, shift: int) -> DataFrame:
    """Pairs of members of different groups that share a list and may be similar by their sizes.

    A list falls into classes of sizes that are up to (100 / percent) ** 2 apart;
    sizes similar enough for a link are in one class with a ``shift`` of 0 or
    of 1.  In each class one member of every group is paired with that of one
    group, all picked by a hash that differs from list to list.  Texts that are
    alike share many lists, so they meet in one of them even where each list
    also holds others that resemble neither.  In sets with few shingles the
    smallest set of the class is picked, since the others are that set and more.
    """
    scale = F.log(F.col("n_shingles")) / float(np.log(100 / percent))
    lists = (lists.join(roots.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "key", F.coalesce("root", "id").alias("root"), F.floor((scale + shift) / 2 + 1e-9).alias("class"),
                     F.when(F.col("n_shingles") <= TINY, F.col("n_shingles")).otherwise(0).alias("few")))
    members = lists.groupBy("key", "class", "root").agg(
        F.min(F.struct("few", F.xxhash64("key", "id").alias("draw"), "id")).alias("member"))
    heads = members.groupBy("key", "class").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    return members.join(heads, ["key", "class"]).where("member.id <> first.id").select(F.col("first.id").alias("head"), "member.id")


def crossing_prefixes(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The shingles by which sets of different groups must meet if they are linked, a row each.

    Shingles are ordered by the number of sets that have them, those found in
    one group only before all others.  Sets with a similarity of ``percent``
    share that part of the larger one, and a prefix is one shingle longer than
    the rest of its set, so the prefixes of two such sets have a shingle in
    common.  Sets with too many shingles that no other group has are left out.

    Returns ``id``, ``root``, ``n_shingles``, ``parity``, ``alone`` (the number
    of shingles that no other group has), ``key`` and ``place`` (its position
    after those).
    """
    grouped = (sets.join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("id", F.coalesce("root", "id").alias("root"), "n_shingles", "parity", "shingles"))
    values = grouped.select("id", "root", F.explode("shingles").alias("key"))
    crossing = (values.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"))
                .where("low < high").select("key", "members"))
    ranked = (values.join(crossing, "key").groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("members", "key"))).alias("ranked")))
    rest = F.floor(F.col("n_shingles") * (100 - percent) / 100 + 1e-9).cast("int")
    return (grouped.drop("shingles").join(ranked, "id").withColumn("alone", F.col("n_shingles").cast("int") - F.size("ranked"))
            .where(F.col("alone") <= rest)
            .select("id", "root", "n_shingles", "parity", "alone",
                    F.posexplode(F.slice("ranked.key", F.lit(1), rest + 1 - F.col("alone"))).alias("place", "key")))


def remaining_pairs(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of sets in different groups whose similarity can reach ``percent``.

    Sets meet in the lists of the shingles of their prefixes.  In each list the
    members outside its largest group are compared with all others, so a large
    group is never compared with itself.  What is dropped cannot be a link: by
    the places of the common shingle in both orders, where those that no other
    group has count as different, or by the parities.
    """
    postings = materialise(sets.sparkSession, crossing_prefixes(sets, roots, percent), "near_prefixes")
    mixed = (postings.groupBy("key", "root").agg(F.count(F.lit(1)).alias("members"))
             .groupBy("key").agg(F.max_by("root", F.struct("members", "root")).alias("top"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("key", "top"))
    x = postings.join(mixed, "key").where("root <> top").select("key", *[F.col(c).alias(f"{c}_x") for c in postings.columns if c != "key"])
    after = [F.col(f"n_shingles{c}") - F.col(f"alone{c}") - F.col(f"place{c}") for c in ("", "_x")]
    most = F.least("place", "place_x") + F.least(*after)
    total = F.col("n_shingles") + F.col("n_shingles_x")
    apart = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_x")[i])) for i in range(PARITY_WORDS))
    return (x.join(postings, "key")
            .where((F.col("root") != F.col("root_x")) & (most * (100 + percent) >= total * percent)
                   & (apart * (100 + percent) <= total * (100 - percent)))
            .select(F.least("id", "id_x").alias("a"), F.greatest("id", "id_x").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
                    k: int = 64) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles are linked by a Jaccard similarity of ``percent`` or more.

    1. Texts with the same shingle set become one entry, however many there are.
       Entries with too many shingles that no other entry has are linked with
       nothing; a part of the shingles tells most of them.  Only the others go on.
    2. Inverted lists bring together entries with a common key.  Each entry is
       compared only with the head of its lists, the entry that shares most
       with the others, so n copies cost n comparisons and not n squared.
    3. The sketches of both sides, their ``k`` smallest hashes, estimate the
       similarity of their union and discard pairs far below the threshold.
       The full sets decide the rest.
    4. Entries can be linked with each other but not with their head.  In two
       more rounds one member of every group found so far is compared with that
       of another group of like size in the same list.  These rounds too cost no
       more than the lists are long.
    5. What sketches missed is found without chance: entries of different groups
       are compared wherever the rarest shingles of both sets meet.

    A text with fewer than ``size`` words is one shingle; a null text or one
    without words has an empty set and is linked with nothing.  Rows without an
    id are left out; rows that repeat an id must repeat its text.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether the row is that one).
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = materialise(spark, set_digests(docs, size), "near_digests")
    entries = materialise(spark, found.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("entry")), "near_entries")
    single = found.join(entries.select(F.col("entry").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    some = materialise(spark, linkable(single, "part", percent), "near_linkable")
    sets = materialise(spark, shingle_sets(docs.join(some, "id", "left_semi"), size).dropDuplicates(["id"]), "near_sets")
    sets = materialise(spark, sets.join(linkable(sets, "shingles", percent), "id", "left_semi"), "near_sets")
    low = sets.select("id", "n_shingles", F.slice("shingles", 1, k).alias("sketch"))

    postings = low.select("id", "n_shingles", F.explode(sketch_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = materialise(spark, postings.join(shared, "key"), "near_lists")
    weight = lists.groupBy("id").agg(F.sum("n").alias("weight"))
    heads = lists.join(weight, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", "id")).alias("head"))
    pairs = lists.join(heads, "key").where("id <> head").select("head", "id")
    links = confirmed_links(sets, likely_links(pairs, low, percent, k), percent)
    roots = connected_components(links)
    for shift in (0, 1):
        pairs = pairs_between_groups(lists, roots, percent, shift)
        links = links.union(confirmed_links(sets, likely_links(pairs, low, percent, k), percent))
        roots = connected_components(links)
    links = links.union(confirmed_links(sets, remaining_pairs(sets, roots, percent), percent))
    roots = connected_components(links)

    groups = (entries.join(roots.withColumnRenamed("node", "entry"), "entry", "left")
              .select("same", F.coalesce("root", "entry").alias("root")))
    out = found.select("id", "n_shingles", "same").join(groups, "same", "left").withColumn("root", F.coalesce("root", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", F.col("root").alias("component_id"),
                      (F.col("id") == F.col("root")).alias("kept"))
