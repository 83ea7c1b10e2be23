"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    when,
)

from foldsmith.llm.frames import (
    DOC_ID,
    KEY,
    SIZE,
    TEXT,
    group_size,
    skew_aware_join,
    with_row_key,
)
from foldsmith.storage import store

N_BITS = 64

_ASCII_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FULL_WEIGHT_BYTES = 12


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document with its `doc_id` and the `fingerprint` of its full text.

    Identical texts get identical fingerprints in any corpus. Null texts, empty texts and texts
    without terms get 0. Rows with a null or duplicate id each produce their own output row. Other
    columns are ignored, and empty input gives empty output.
    """
    return simhash(with_row_key(docs.select(DOC_ID, TEXT)), [KEY, DOC_ID], TEXT).drop(
        KEY
    )


def simhash(df: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """Return `key_cols`, which must form a unique key, and a 64-bit `fingerprint` of `text_col`.

    Terms are the lowercased words. For each bit, an occurrence adds its weight if that bit of its
    hash is 1 and subtracts it otherwise. The bit is set if the total is positive, so ties give 0.
    The weight is the square of the term's capped length: long words are rare, so this approximates
    inverse document frequency without making fingerprints corpus-dependent. Partial aggregation
    means only one row per text is shuffled, regardless of its length.
    """
    terms = explode_outer(split(lower(text_col), _ASCII_SEPARATORS)).alias("_term")
    capped_length = (
        f"cast(least(coalesce(octet_length(_term), 0), {_FULL_WEIGHT_BYTES}) as long)"
    )
    weighted_hashes = df.select(*key_cols, terms).selectExpr(
        *key_cols,
        "xxhash64(_term) as _hash",
        f"{capped_length} * {capped_length} as _weight",
    )
    # Shifting a bit to the sign position and back sign-extends it to all ones or all zeros.
    bit_weights = [
        f"sum(shiftright(shiftleft(_hash, {63 - bit}), 63) & _weight)"
        for bit in range(N_BITS)
    ]
    bit_exprs = [
        f"if(2 * {weight} > sum(_weight), shiftleft(1L, {bit}), 0L)"
        for bit, weight in enumerate(bit_weights)
    ]
    return weighted_hashes.groupBy(*key_cols).agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / N_BITS


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, part_size: int = 256
) -> DataFrame:
    """Find all distinct fingerprints within Hamming distance `radius`, as `(fingerprint, near)`.

    `near` lists neighbouring fingerprints, each with its row count, `n_rows`. A fingerprint may
    have several output rows; together they list each of its neighbours exactly once. Null
    fingerprints are excluded.

    The bits are split into `n_blocks` blocks, and neighbours differ in at most `radius` of them.
    Each combination of `n_blocks - radius` blocks defines a hash table, and only fingerprints that
    match on those blocks are compared. Skewed buckets are split into parts of about `part_size`
    fingerprints, with one row per pair of parts.
    """
    grouped = fingerprints.filter("fingerprint is not null").groupBy("fingerprint")
    fingerprint_counts = store(grouped.agg(count("*").alias("n_rows")))
    masks = array(*(lit(mask).cast("long") for mask in block_masks(radius, n_blocks)))
    entries = fingerprint_counts.select(
        struct("*").alias("entry"), explode(masks).alias("mask")
    )
    entries = entries.withColumn("bucket", expr("entry.fingerprint & mask"))
    buckets = entries.groupBy("mask", "bucket").agg(group_size()).filter(col(SIZE) > 1)
    buckets = store(buckets.withColumn("n_parts", ceil(col(SIZE) / part_size)))
    left_parts = store(
        skew_aware_join(entries, buckets, ["mask", "bucket"], spread_by="entry")
        .withColumn("part", expr("pmod(xxhash64(entry), n_parts)"))
        .repartition("mask", "bucket", "part")
        .groupBy("mask", "bucket", "part", "n_parts")
        .agg(collect_list("entry").alias("entries"))
    ).withColumn("other", explode(expr("sequence(0, n_parts - 1)")))
    right_parts = left_parts.selectExpr(
        "mask", "bucket", "other as part", "part as other", "entries as facing"
    )

    def is_first_near_match(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_matching_mask = get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == col("mask")
        )

    return (
        left_parts.join(right_parts, ["mask", "bucket", "part", "other"])
        .select("mask", "facing", explode("entries.fingerprint").alias("fingerprint"))
        .select("fingerprint", F.filter("facing", is_first_near_match).alias("near"))
        .filter("array_size(near) > 0")
    )


def with_near_count(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add `n_near`, the number of other rows with a `fingerprint` within Hamming distance `radius`.

    The count includes exact matches, is null for a null fingerprint, and replaces any existing
    `n_near` column. The input is scanned more than once, so it should be materialized first.
    """
    near_matches = find_near_fingerprints(fingerprints, radius, n_blocks).selectExpr(
        "fingerprint", "aggregate(near.n_rows, 0L, (total, n) -> total + n) as n"
    )
    exact_matches = fingerprints.selectExpr("fingerprint", "1L as n").dropna()
    counts = (
        exact_matches.union(near_matches)
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n"), group_size())
    )
    # Most fingerprints match no other row, so omit those from the lookup table.
    counts = store(counts.filter("n > 1").withColumnRenamed("n", "_n_alike"))
    joined = skew_aware_join(
        fingerprints, counts, ["fingerprint"], "left", spark_partition_id()
    )
    n_near = when(isnotnull("fingerprint"), expr("coalesce(_n_alike - 1, 0)"))
    return joined.drop("n_near").withColumn("n_near", n_near).drop("_n_alike")


def block_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask per hash table, selecting the leading bits of its permutation."""
    if not 0 <= radius < n_blocks <= N_BITS:
        raise ValueError(
            "there must be more blocks than the radius, and no more than bits"
        )
    boundaries = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, n_blocks - radius))
    return [mask - (mask >> N_BITS - 1 << N_BITS) for mask in masks]
