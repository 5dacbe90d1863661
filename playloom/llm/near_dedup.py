"""Near-duplicate groups of documents by min-max hashing of their word shingles.

Each hash function gives two signature values, the smallest and the largest hash of a document's
shingles, so half as many hashes make a signature of the same length. Documents that agree in a whole
band of the signature share a bucket. Links are always confirmed on the full shingle
sets, so hashing only decides which pairs are looked at.

Groups of copies can be very large, so buckets are never expanded into all pairs:

1. Documents with equal shingle sets form one class and count once from here on.
2. Each bucket has a few leaders. Every class is compared with those that it shares most buckets with.
3. Only classes that the links so far haven't joined to the largest part of their bucket are compared with the
   rest of the bucket, by short bit sketches first, leaving out pairs that are already joined. So no link is lost, and a large group
   of near copies, which its leaders join, costs comparisons in proportion to its size.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.batches import mixed, space_words, window_hashes, with_computed, word_hashes
from playloom.llm.tables import written
from playloom.operators.graph import star_components

# 64 hash functions, hence 128 signature values in 32 bands of 4: two documents of similarity 0.8 miss each other
# in every band once in twenty million times, more similar ones less often.
HASH_FUNCTIONS, BAND_VALUES = 64, 4
# Bits of the finer sketch that pairs are compared by before their full sets are, two for each hash function.
SKETCH_BITS = 2048
_FACTORS = np.random.default_rng(7).integers(1, 2**63, size=SKETCH_BITS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE = 4096
# Leaders of a bucket, and leaders that each class is compared with first. More of them leave fewer classes apart.
LEADERS = 6


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``length`` words, lower-cased in A-Z; a shorter text is one run."""
    words = word_hashes([w.lower() for w in space_words(text)])
    return np.unique(window_hashes(words, min(length, len(words)))) if len(words) else words


def _extremes(hashes: np.ndarray, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value of each hash function over the shingles."""
    low, high = np.full(functions, np.iinfo(np.uint64).max, np.uint64), np.zeros(functions, np.uint64)
    for at in range(0, len(hashes), _SLICE):
        each = hashes[at:at + _SLICE, None] * _FACTORS[:functions]
        np.minimum(low, each.min(axis=0), out=low)
        np.maximum(high, each.max(axis=0), out=high)
    return low, high


def bands(hashes: np.ndarray) -> np.ndarray:
    """One number per band of the signature; documents that share a number share a bucket."""
    values = np.stack(_extremes(hashes, HASH_FUNCTIONS), axis=1).reshape(-1, BAND_VALUES)
    places = np.arange(values.size, dtype=np.uint64).reshape(values.shape)
    return mixed(mixed(values + places).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit of each smallest and largest value. Two documents of similarity s differ in about (1 - s) / 2 of them."""
    values = mixed(np.concatenate(_extremes(hashes, SKETCH_BITS // 2)))
    return np.packbits((values & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """Adds n_shingles, the class of the shingle set (null if it is empty) and the bands."""
    def build():
        def sign(text):
            found = shingles(text, length)
            if not len(found):
                return 0, None, None
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), bands(found)
        return sign

    return with_computed(docs, ["text"], "n_shingles bigint, class binary, bands array<bigint>", build)


def _shingle_sets(docs: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """(class, shingles, sketch) of each of the ``classes``, read from its sample document."""
    def build():
        def describe(text):
            found = shingles(text, length)
            return found.view(np.int64), sketch(found)
        return describe

    wanted = classes.select("class", F.col("sample.id").alias("want_id"), F.col("sample.text_hash").alias("want_text"))
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("want_id")) & (F.xxhash64("text") == F.col("want_text")))
    return (with_computed(texts.select("class", "text"), ["text"], "shingles array<bigint>, sketch array<bigint>", build)
            .select("class", "shingles", "sketch").dropDuplicates(["class"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(src, dst)`` whose full shingle sets are at least ``percent`` per cent similar."""
    of_src = sets.select(F.col("class").alias("src"), F.col("shingles").alias("src_set"))
    of_dst = sets.select(F.col("class").alias("dst"), F.col("shingles").alias("dst_set"))
    both = pairs.join(of_dst, "dst").join(of_src, "src")
    shared, total = F.size(F.array_intersect("src_set", "dst_set")), F.size("src_set") + F.size("dst_set")
    return (both.select("src", "dst", shared.alias("shared"), total.alias("total"))
            .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("src", "dst"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of two classes, each once, as (src, dst)."""
    return (pairs.where("class != other").select(F.least("class", "other").alias("src"), F.greatest("class", "other").alias("dst"))
            .distinct())


def _nearest_leaders(shared: DataFrame) -> DataFrame:
    """Pairs of each class with the leaders that most of its buckets have, which are the likeliest to be similar."""
    met = (shared.repartition("class").select("class", F.explode("leaders").alias("other")).where("class != other")
           .groupBy("class", "other").agg(F.count(F.lit(1)).alias("buckets")))
    # A class meets no more leaders than its bands have, so the lists stay short.
    best = met.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("buckets", "other")), asc=False).alias("met"))
    return _ordered(best.select("class", F.explode(F.slice("met", 1, LEADERS)["other"]).alias("other")))


def _first_shared_band() -> "F.Column":
    """Join condition that meets a pair of classes only in the first bucket they share."""
    n_bands = 2 * HASH_FUNCTIONS // BAND_VALUES
    return F.col("band") == F.coalesce(*(F.when(F.col("bands")[i] == F.col("other_bands")[i], F.col("bands")[i]) for i in range(n_bands)))


def _close_sketches(percent: int) -> "F.Column":
    """Whether two sketches are no further apart than those of documents of just the wanted
    similarity ever are (5 standard deviations)."""
    # As one array function, since a long sum of terms makes joins too large for the JVM to compile.
    bits = F.zip_with("sketch", "other_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    share = (1 - percent / 100) / 2
    return differing <= SKETCH_BITS * share + 5 * (SKETCH_BITS * share * (1 - share)) ** 0.5


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. ``component_id`` is the smallest id that links lead to, the document's own included, and
    ``kept`` marks the document that has it. A text without words, or null, is linked with nothing. Rows
    that repeat an id stand or fall together; rows without an id group by text and are kept only if no member has one.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(_signatures(docs.withColumn("text_hash", F.xxhash64("text")), shingle_words).drop("text"), "signatures")
    classes = written(signed.where("class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("first_id"), F.min(F.struct("id", "text_hash")).alias("sample"), F.first("bands").alias("bands")), "classes")

    buckets = classes.select("class", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = written(buckets.join(sizes, "band"), "buckets")
    # The text that a group's copies were made from shares most buckets with them, so it becomes their leader.
    ranked = met.join(met.groupBy("class").agg(F.sum("size").alias("weight")), "class")
    heaviest = [F.max(F.when(F.pmod(F.xxhash64("class"), F.lit(LEADERS)) == i, F.struct("weight", "class")))["class"]
                for i in range(LEADERS)]
    leaders = ranked.groupBy("band").agg(F.array_compact(F.array(*heaviest)).alias("leaders"))
    shared = met.select("class", "band").join(leaders, "band")
    near_leader = written(_nearest_leaders(shared), "pairs")
    sets = written(_shingle_sets(docs, classes.join(met.select("class").distinct(), "class"), shingle_words), "shingles")
    close = (near_leader.join(sets.select(F.col("class").alias("dst"), F.col("sketch").alias("other_sketch")), "dst")
             .join(sets.select(F.col("class").alias("src"), "sketch"), "src").where(_close_sketches(percent)).select("src", "dst"))
    links = written(_confirmed(close, sets, percent), "links")

    joined = star_components(links)
    part_of = joined.select(F.col("id").alias("class"), F.col("component").alias("part"))
    placed = written(met.select("band", "class").join(part_of, "class", "left")
                     .withColumn("part", F.coalesce("part", "class")), "parts")
    main = (placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("band").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("size", "part"))["part"].alias("main_part"))
            .where("parts > 1").select("band", "main_part"))
    known = sets.select("class", "sketch").join(classes.select("class", "bands"), "class")
    split = placed.join(main, "band").join(known, "class")
    apart = split.where("part != main_part").select(
        "band", *(F.col(c).alias(f"other_{c}") for c in ("class", "part", "bands", "sketch")))
    rest = (split.join(apart, "band").where((F.col("part") != F.col("other_part")) & _first_shared_band() & _close_sketches(percent))
            .select("class", F.col("other_class").alias("other")))
    rest = _ordered(rest).join(near_leader, ["src", "dst"], "left_anti")
    more = written(_confirmed(rest, sets, percent), "links")
    if not more.isEmpty():
        joined = star_components(links.unionByName(more))

    groups = joined.withColumnRenamed("id", "class").join(classes.select("class", "first_id"), "class")
    group_ids = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    of_class = (classes.select("class", "first_id").join(groups.select("class", "component").join(group_ids, "component"), "class", "left")
                .select("class", F.coalesce("group_id", "first_id").alias("class_id")))
    return (signed.select("id", "n_shingles", "class").join(of_class, "class", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("class_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
