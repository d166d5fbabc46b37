"""Detect near duplicates with SimHash and multi-index hashing (Norouzi, Punjani, Fleet, 2012).

The 64-bit fingerprint is split into segments, each with its own hash table. Two fingerprints within
the distance threshold must be within a smaller radius in at least one segment. Each fingerprint
therefore probes a small Hamming ball around each segment, and candidates are verified against the
full distance. Entries are also indexed under their own balls, so half the radius is enough. This
keeps the balls small and the segments wide enough that random collisions are rare. The search is
exact, with no false positives or false negatives.

Fingerprints are deduplicated first. Skewed buckets are split into tiles of bounded size, and each
task returns only a spanning forest of its verified matches rather than all pairs.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starforge.llm.arrays import (
    group_start_mask,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    text_chunks,
    rebatch_by_key,
)
from starforge.llm.documents import (
    first_per_key,
    identity,
    text_or_empty,
    unique_column_name,
)
from starforge.operators.frames import union_all
from starforge.operators.graphs import connected_components
from starforge.scratch import materialize, build_and_materialize, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SUB_BUCKET_SIZE = 512
CHUNK_BYTES = 2**20
_PAIR_BATCH_SIZE = 2**19
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


class Segment(NamedTuple):
    """Fingerprint bits `shift` to `shift + width - 1`, searched within a Hamming `radius`."""

    shift: int
    width: int
    radius: int

    def balls(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each `fingerprint` into one row per `bucket` in its Hamming ball.

        Any two fingerprints whose segments are within the radius share at least one bucket.
        """
        flip_counts = range((self.radius + 1) // 2 + 1)
        bit_combinations = (
            bits
            for n in flip_counts
            for bits in itertools.combinations(range(self.width), n)
        )
        flip_masks = array(
            *(lit(sum(1 << bit for bit in bits)) for bits in bit_combinations)
        )
        bits = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            2**self.width - 1
        )
        base_bucket = bits + lit(self.shift << 32)
        probes = fingerprints.select(
            "fingerprint", explode(flip_masks).alias("flip")
        ).select("fingerprint", base_bucket.bitwiseXOR(col("flip")).alias("bucket"))
        # When two values differ by one bit, only the higher one needs to probe the other's bucket.
        return (
            probes.filter(col("bucket") <= base_bucket) if self.radius == 1 else probes
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` as 16 hex digits, and `component_id` for every row.

    `component_id` is the minimum document id in the row's connected component, and is null only if
    all ids in the component are null. Null texts and texts without words have fingerprint zero and
    are matched like any other. Duplicate rows get the same result, empty input returns no rows,
    and other columns are ignored.
    """
    members, components = _find_components(docs, shingle_words, max_distance)
    return members.join(components, "fingerprint", "left").select(
        "identity.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("first.doc_id", "identity.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, preserving all columns."""
    members, components = _find_components(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "identity")
    duplicates = members.join(components, "fingerprint").filter(
        col("identity") != col("first")
    )
    duplicate_keys = materialize(
        duplicates.select(col("identity").alias(key_col)).distinct()
    )
    release(members, components)
    distinct_docs = first_per_key(
        docs.withColumn(key_col, identity()), key_col, col("doc_id")
    )
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            yield pa.array(_compute_fingerprints(texts.to_pylist(), shingle_words))

    return simhash_udf(text.cast("binary"))


def plan_segments(max_distance: int) -> list[Segment]:
    """Choose the fewest, widest segments that keep each search radius at most two.

    The sum of `radius + 1` over all segments exceeds `max_distance`, so every matching pair is
    within the radius of at least one segment.
    """
    n_segments = max(2, math.ceil((max_distance + 1) / 3))
    bounds = itertools.pairwise(64 * i // n_segments for i in range(n_segments + 1))
    radii = ((max_distance + 1 + i) // n_segments - 1 for i in range(n_segments))
    return [
        Segment(low, high - low, r) for (low, high), r in zip(bounds, radii) if r >= 0
    ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, sub_bucket_size: int = SUB_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of distinct `fingerprint` values.

    Buckets larger than `sub_bucket_size` are salted into sub-buckets, and each pair of sub-buckets
    is compared in one tile.
    """
    probes = union_all(
        segment.balls(fingerprints) for segment in plan_segments(max_distance)
    )
    skewed_buckets = materialize(
        probes.groupBy("bucket").count().filter(col("count") > sub_bucket_size)
    )
    n_sub_buckets = coalesce(ceil(col("count") / sub_bucket_size), lit(1))
    salt = pmod(xxhash64("fingerprint"), n_sub_buckets)
    other_salt = col("other")
    tile = xxhash64("bucket", least(salt, other_salt), greatest(salt, other_salt))
    return (
        probes.join(skewed_buckets, "bucket", "left")
        .withColumn("other", explode(sequence(lit(0), n_sub_buckets - 1)))
        .select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_tiles, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `identity` and `fingerprint`, and a lookup from fingerprint to the identity
    of its component's representative (`first`). The lookup omits single-row components.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "Shingles need at least one word, and a distance lies between 0 and 64."
        )
    members = materialize(
        docs.select(
            identity().alias("identity"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    build_representatives = partial(_component_representatives, members, max_distance)
    return members, build_and_materialize(docs.sparkSession, build_representatives)


def _component_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    min_identity = F.min(
        struct(isnull("identity.doc_id").alias("anonymous"), "identity")
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            min_identity.alias("least"), count("*").alias("n")
        )
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    grouped = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter((col("n") > 1) | isnotnull("component_id"))
        .select(
            "fingerprint",
            "least",
            coalesce("component_id", "fingerprint").alias("group"),
        )
    )
    representatives = materialize(
        grouped.groupBy("group").agg(F.min("least")["identity"].alias("first"))
    )
    return grouped.join(representatives, "group").select("fingerprint", "first")


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    word_lists = [text.lower().split() for text in texts]
    n_words = np.fromiter(map(len, word_lists), np.int64)
    joined = b" " + b"".join(b" ".join(words) + b" " for words in word_lists if words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word = concat_ranges(counts_to_offsets(n_words)[:-1], n_shingles)
    row_idx = np.repeat(np.arange(len(texts)), n_shingles)
    bounds = zip(
        memoryview(spaces[first_word] + 1),
        memoryview(spaces[first_word + width[row_idx]]),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], HASH_SEED) for start, end in bounds), "<u8"
    )

    result = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            row_idx * 256 + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority = 2 * (counts @ _BITS_OF_BYTE) > n_shingles[:, None]
        result[:, byte_idx] = np.packbits(majority, axis=1)[:, 0]
    return result.view("<i8")[:, 0]


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs within each tile and yield a spanning forest of the matches."""
    for batch in rebatch_by_key(batches, "tile"):
        values = batch["fingerprint"].to_numpy()
        rows = np.arange(len(batch))
        tile_start = np.maximum.accumulate(
            rows * group_start_mask(batch["tile"].to_numpy())
        )
        n_preceding = rows - tile_start
        distinct, node_ids = np.unique(values, return_inverse=True)
        roots = np.arange(len(distinct))
        for chunk in slice_by_size(n_preceding, _PAIR_BATCH_SIZE):
            left = np.repeat(rows[chunk], n_preceding[chunk])
            right = concat_ranges(tile_start[chunk], n_preceding[chunk])
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            roots = _union_roots(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        is_child = distinct[roots] != distinct
        yield pa.record_batch({"a": distinct[roots[is_child]], "b": distinct[is_child]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge node pairs using union-find with path compression, and return each node's root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
