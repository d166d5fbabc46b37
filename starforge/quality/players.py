"""Detect likely duplicate players by fuzzy name matching.

Two names are one edit apart if they share a prefix and a suffix, separated by one character in one
name and by a different character or none in the other. Every such split of a name is hashed, and
names are joined on the split hash. This finds every matching pair with very few false positives.
Prefix and suffix hashes are cumulative XORs, so the work is linear in name length.

Two splits per character are too many to shuffle, but a single edit leaves one half of a name
unchanged. The halves therefore serve as blocking keys: names are partitioned by half, and splits
are generated within each partition and dropped if no other name shares them. Only names with a
skewed half, one too frequent for a single task, have all their splits shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    right,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from starforge.functions.text import strip_whitespace
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.frames import explode_variants
from starforge.operators.joins import salted_join
from starforge.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from starforge.sizing import ROWS_PER_TASK, compute_task_count

# Halves are hashed into buckets (`lot`), which are cheaper to count. Several per task balance load.
_LOTS_PER_TASK = 32


def find_similar_player_names(players: DataFrame) -> DataFrame:
    """Find pairs of players with the same citizenship and names within edit distance 1.

    Names are trimmed and lowercased before comparison. Matching runs on distinct spellings, so a
    name shared by many players is processed only once.
    """
    deduplicated = drop_duplicates_and_conflicts(players, "player_id").select(
        "player_id",
        col("country_of_citizenship").alias("country"),
        lower(strip_whitespace(col("name"))).alias("name"),
    )
    valid_df = deduplicated.filter(isnotnull("country") & (col("name") != ""))
    player_names, metrics = materialize_with_metrics(
        valid_df, n_splits=F.sum(2 * F.length("name") + 1)
    )
    spelling_pairs = materialize(
        _find_similar_spellings(player_names, metrics["n_splits"] or 0)
    )
    exploded_spelling = explode(array("spelling_1", "spelling_2")).alias("spelling")
    candidate_spellings = materialize(
        spelling_pairs.select(exploded_spelling).distinct()
    )
    hashed_names = player_names.withColumn("spelling", _spelling_hash())
    candidates = materialize(
        hashed_names.join(candidate_spellings, "spelling", "left_semi")
    )

    def alias_candidates(suffix: str) -> DataFrame:
        return candidates.toDF(*(f"{column}_{suffix}" for column in candidates.columns))

    left_df = materialize(alias_candidates("1").join(spelling_pairs, "spelling_1"))
    pairs = salted_join(left_df, alias_candidates("2"), ["spelling_2"], "inner")
    spellings_differ = col("spelling_1") != col("spelling_2")
    is_canonical_pair = spellings_differ | (col("player_id_1") < col("player_id_2"))
    # Hashes can collide, so verify candidate pairs against the actual strings.
    same_prefix, same_suffix = (
        substring_fn("name_1", length) == substring_fn("name_2", length)
        for substring_fn, length in ((left, "n_before"), (right, "n_after"))
    )
    max_length = greatest(F.length("name_1"), F.length("name_2"))
    within_one_edit = (
        same_prefix & same_suffix & (max_length <= col("n_before") + col("n_after") + 1)
    )
    return pairs.filter(
        is_canonical_pair & within_one_edit & (col("country_1") == col("country_2"))
    ).select(
        least("player_id_1", "player_id_2").alias("player_a"),
        greatest("player_id_1", "player_id_2").alias("player_b"),
        (col("name_1") != col("name_2")).cast("int").alias("distance"),
    )


def _spelling_hash() -> Column:
    return xxhash64("country", "name")


def _find_similar_spellings(player_names: DataFrame, n_splits: int) -> DataFrame:
    """Return distinct spelling pairs one edit apart, plus a self-pair for each shared spelling.

    Each pair has a common prefix of length `n_before` and a common suffix of length `n_after`.
    """
    splits = materialize(_build_candidate_splits(player_names, n_splits))
    left_df = splits.withColumnRenamed("spelling", "spelling_1")
    right_df = splits.filter("skips").select(
        "split", col("spelling").alias("spelling_2")
    )
    is_canonical_pair = ~col("skips") | (col("spelling_1") < col("spelling_2"))
    # Both sides grow with the input, so use a sort-merge join instead of a broadcast.
    similar_pairs = left_df.join(right_df.hint("merge"), "split").filter(
        is_canonical_pair
    )
    self_pairs = left_df.filter("shared").withColumn("spelling_2", col("spelling_1"))
    return (
        similar_pairs.unionByName(self_pairs)
        .groupBy("spelling_1", "spelling_2")
        .agg(F.min("n_before").alias("n_before"), F.max("n_after").alias("n_after"))
    )


def _build_candidate_splits(player_names: DataFrame, n_splits: int) -> DataFrame:
    """Return matching splits for buckets that fit in a task, and all splits for skewed buckets."""
    n_tasks = compute_task_count(player_names.sparkSession, n_splits)
    halves = _explode_name_halves(player_names).withColumn(
        "lot", pmod(_half_hash(), n_tasks * _LOTS_PER_TASK)
    )
    bucket_sizes = halves.groupBy("lot").agg(
        F.sum(F.length("name") + 1).alias("n_splits")
    )
    skewed_buckets, n_skewed = materialize_with_count(
        bucket_sizes.filter(col("n_splits") > ROWS_PER_TASK)
    )
    if not n_skewed:
        return _filter_matching_splits(halves, n_tasks)
    matched_splits = _filter_matching_splits(
        halves.join(skewed_buckets, "lot", "left_anti"), n_tasks
    )
    remainders = _extract_remainders(halves.join(skewed_buckets, "lot", "left_semi"))
    deduplicated = remainders.groupBy(*remainders.columns).agg(
        (count("*") > 1).alias("shared")
    )
    skewed_splits = _explode_splits(deduplicated.repartition(n_tasks, "spelling"))
    return matched_splits.unionByName(skewed_splits.select(*matched_splits.columns))


def _filter_matching_splits(halves: DataFrame, n_tasks: int) -> DataFrame:
    """Return splits that are repeated or `shared`. All windows reuse a single shuffle on `lot`."""
    remainders = _extract_remainders(halves.repartition(n_tasks, "lot"))
    spelling = col("spelling")
    half_window = Window.partitionBy("lot", "half").orderBy("spelling")
    prev_spelling = lag(spelling).over(half_window)
    next_spelling = lead(spelling).over(half_window)
    # Keep the first row per spelling, unless no other player shares that half.
    is_candidate = coalesce(prev_spelling != spelling, next_spelling.isNotNull())
    flagged = remainders.withColumns(
        {"wanted": is_candidate, "shared": next_spelling.eqNullSafe(spelling)}
    )
    has_match = count("*").over(Window.partitionBy("lot", "half", "split")) > 1
    splits = _explode_splits(flagged.filter("wanted")).withColumn("matched", has_match)
    return splits.filter(col("matched") | col("shared")).drop("lot", "half", "matched")


def _explode_name_halves(player_names: DataFrame) -> DataFrame:
    """Emit one row per name half: a prefix of length `n_kept` if `at_start`, otherwise a suffix.

    A matching pair shares half of the longer name, rounded down, so odd lengths round both ways.
    """
    half_lengths = (shiftright(F.length("name") + offset, 1) for offset in (0, 1))
    half_length = explode(sequence(*half_lengths)).alias("n_kept")
    is_prefix = explode(lit([True, False]))
    return player_names.select("country", "name", half_length).withColumn(
        "at_start", is_prefix
    )


def _half_hash() -> Column:
    half = when(col("at_start"), left("name", "n_kept")).otherwise(
        right("name", "n_kept")
    )
    return xxhash64("country", "at_start", half)


def _extract_remainders(halves: DataFrame) -> DataFrame:
    """Hash each `half` and extract the name's remainder (`rest`), where any edit must occur."""
    remainder_length = F.length("name") - col("n_kept")
    remainder = when(col("at_start"), right("name", remainder_length)).otherwise(
        left("name", remainder_length)
    )
    derived_columns = {
        "half": _half_hash(),
        "spelling": _spelling_hash(),
        "rest": remainder,
    }
    return halves.withColumns(derived_columns).drop("country", "name")


def _explode_splits(remainders: DataFrame) -> DataFrame:
    """Emit the hash of every `split` in a name's remainder, and whether it `skips` a character.

    For a `shared` spelling, only the split whose prefix is the full name retains that flag.
    """
    with_chars = remainders.withColumns(
        {
            "length": F.length("rest"),
            "letters": array_append(split("rest", ""), lit(None)),
        }
    )
    exploded = with_chars.select("*", posexplode("letters").alias("place", "letter"))
    n_remaining = col("length") - col("place")
    prefix_char_hash = xxhash64("letter", "place")
    suffix_char_hash = when(
        n_remaining > 0, xxhash64("letter", -n_remaining)
    ).otherwise(0)
    char_window = Window.partitionBy("lot", "half", "spelling").orderBy("place")
    preceding_window = char_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # As the split advances, XOR each character out of the suffix hash and into the prefix hash.
    hash_delta = zeroifnull(
        bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(preceding_window)
    )
    gapless_hash = (
        bit_xor(suffix_char_hash)
        .over(full_window)
        .bitwiseXOR(hash_delta)
        .bitwiseXOR(col("half"))
    )
    remainder_offset = when(col("at_start"), col("n_kept")).otherwise(0)
    prefix_length = col("place") + remainder_offset
    suffix_length = n_remaining + col("n_kept") - remainder_offset
    gapped_hash = col("gapless").bitwiseXOR(suffix_char_hash)
    split_variants = explode_variants(
        {"split": col("gapless"), "n_after": suffix_length, "skips": lit(False)},
        {"split": gapped_hash, "n_after": suffix_length - 1, "skips": lit(True)},
    )
    splits = exploded.withColumns(
        {"gapless": gapless_hash, "n_before": prefix_length}
    ).select("*", split_variants)
    in_remainder = n_remaining >= col("skips").cast("int")
    matches_half_length = col("n_kept") == shiftright(
        col("n_before") + col("n_after") + 1, 1
    )
    is_shared = col("shared") & ~col("skips") & (col("n_after") == 0)
    return splits.filter(in_remainder & matches_half_length).select(
        "lot",
        "half",
        "spelling",
        "split",
        "n_before",
        "n_after",
        "skips",
        is_shared.alias("shared"),
    )
