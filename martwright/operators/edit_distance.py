"""An exact similarity self-join for strings within an edit distance of two.

Each string gets signatures such that any matching pair shares at least one. Only strings that share
a signature are compared, so cost scales with the number of near matches rather than group size.

A signature is the string with up to two code points deleted (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). Only a few positions need to be tried. The first
edit between two strings can be placed at the end of their common prefix, and the second at the
start of their common suffix or right after the first. A string therefore only needs the positions
where it *branches* from another string in its group, scanning from either end. Shared prefixes and
unique suffixes contain no branch positions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    length,
    levenshtein,
    struct,
    when,
    xxhash64,
)

from martwright.operators.candidates import candidate_pairs
from martwright.operators.lookup import lookup
from martwright.operators.sizing import estimated_bytes
from martwright.sources.scratch import materialize

_MAX_EDITS = 2
# Signatures are many times larger than their source strings, so keep each task's input small.
_TEXT_BYTES_PER_TASK = 2**20


def find_pairs_within_two_edits(texts: DataFrame) -> DataFrame:
    """Return (a, b, distance) for each pair of rows in a group with edit distance at most two.

    `texts` has a unique bigint `item`, a nullable `group`, and a `text`. `a` and `b` are the two
    rows as structs.
    """
    texts = materialize(texts)
    candidates = materialize(edit_distance_candidates(texts))

    rows = texts.select("item", struct("*"))
    pairs = lookup(candidates, rows.toDF("item_a", "a"), "item_a")
    pairs = lookup(pairs, rows.toDF("item_b", "b"), "item_b", keys_like=candidates)
    return (
        pairs.filter("a.group <=> b.group")
        .select("a", "b", levenshtein("a.text", "b.text", _MAX_EDITS).alias("distance"))
        .filter("distance >= 0")
    )


def edit_distance_candidates(texts: DataFrame) -> DataFrame:
    """Return (item_a, item_b) pairs sharing a signature: all matches and a few false positives."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partitioned = texts.repartition(
        max(parallelism, estimated_bytes(texts) // _TEXT_BYTES_PER_TASK), "item"
    )
    # A first deletion at position 0, or a second deletion past the end, is a no-op.
    first_positions = "array_union(array(0), ifnull(forwards, array()))"
    suffix_positions = "transform(ifnull(backwards, array()), place -> past - place)"
    second_positions = f"array_union(array(past, first + 1), {suffix_positions})"
    deletion_variant = (
        "left(text, first - 1) || substr(overlay(text, '', second, 1), first + 1)"
    )
    signatures = (
        partitioned.join(_branch_positions(partitioned), "item", "left")
        .withColumn("past", length("text") + 1)
        .withColumn("first", expr(f"explode({first_positions})"))
        .withColumn("second", expr(f"explode({second_positions})"))
        .filter("second > first")
        .selectExpr("item", f"xxhash64(group, {deletion_variant}) AS signature")
    )
    return candidate_pairs(materialize(signatures.distinct()), ["signature"]).distinct()


def _branch_positions(texts: DataFrame) -> DataFrame:
    """Return (item, forwards, backwards): 1-based branch positions from the start and the end.

    A branch position is where strings with a common prefix diverge, or where one of them ends.
    """
    code_points = "array_append(regexp_extract_all(spelling, '(?s).', 0), '')"
    prefix_window = Window.partitionBy("item", "direction").orderBy("index")
    char_hash = xxhash64("index", "point")
    prefix_hash = bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash)
    prefixes = materialize(
        texts.selectExpr(
            "*", "posexplode(array(text, reverse(text))) AS (direction, spelling)"
        )
        .selectExpr(
            "item", "group", "direction", f"posexplode({code_points}) AS (index, point)"
        )
        .withColumn("stem", xxhash64("group", "direction", prefix_hash))
        .drop("group")
    )
    branch_flags = prefixes.groupBy("stem").agg(
        (F.min("point") != F.max("point")).alias("forks")
    )
    positions = [when(col("direction") == n, col("index") + 1) for n in (0, 1)]
    return (
        lookup(prefixes, branch_flags.filter("forks"), "stem", "semi", spread_by="item")
        .groupBy("item")
        .agg(*map(collect_list, positions))
        .toDF("item", "forwards", "backwards")
    )
