"""Allow or block URLs using a rule list that may hold hundreds of millions of entries.

Spark sorts the rules by their 64-bit xxhash. Each executor stores this index in files that its
Python workers memory-map, so they share one copy and load only the memory pages they access. Each
URL is expanded into a few candidate rules. Their digests are looked up by binary search, and each
hit is verified against the stored string. The `pages` DataFrame itself is never shuffled.
"""

import os
import string
import tempfile
from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    left,
    length,
    lit,
    max_by,
    octet_length,
    raise_error,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from martwright.llm.arrays import (
    run_start_mask,
    flatten_lists,
    sequence_indices,
    concat_ranges,
)
from martwright.llm.runtime import apply_arrow_udf, to_struct_array
from martwright.operators.lookup import lookup
from martwright.sources.scratch import materialize, create_scratch_folder

# Index overhead per rule: one digest and one string offset.
_BYTES_PER_RULE = 16


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 8 * 2**30,
) -> DataFrame:
    """Return `pages` with the `host`, `path`, `rule` and `verdict` of each `url`.

    A rule is a host with an optional path prefix: `example.com` or `example.com/en/`. It matches
    that host and its subdomains. The longest matching rule applies, with ties broken by the longer
    host. Host matching is case-insensitive for ASCII letters; path matching is case-sensitive.

    A URL that is null or has no `://` gets an empty host and path and matches no rule. Rules with
    a null field or no host are ignored; a rule listed as both allowed and blocked is blocked. Every
    row of `pages` is returned, including duplicates. Existing columns with the same names as the
    four output columns are overwritten.

    Args:
        rules: rows of `rule` and `verdict`, which is `allow` or `block`.
        default: the verdict when no rule matches, in which case `rule` is null.
        max_index_bytes: the maximum on-disk size of the index per executor. A larger index falls
            back to a shuffle join, with the same result.
    """
    index = _build_sorted_index(rules)
    index_bytes, shapes = index.agg(
        coalesce(F.sum(octet_length("rule") + _BYTES_PER_RULE), lit(0)),
        collect_set(struct("labels", "path_length")),
    ).first()

    parsed = pages.select(
        struct("*").alias("page"),
        _lower_ascii(regexp_extract("url", "://([^/?#]*)", 1)).alias("host"),
        regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path"),
    ).fillna("", ["host", "path"])
    match_rules = _match_by_search if index_bytes <= max_index_bytes else _match_by_join
    matched_df = match_rules(parsed, _candidate_rules(sorted(shapes)), index)

    passthrough_columns = pages.drop("host", "path", "rule", "verdict").columns
    is_blocked = col("match.blocked")
    return matched_df.select(
        *(col("page")[name].alias(name) for name in passthrough_columns),
        "host",
        "path",
        "match.rule",
        when(is_blocked, "block")
        .when(~is_blocked, "allow")
        .otherwise(default)
        .alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_sorted_index(rules: DataFrame) -> DataFrame:
    """Deduplicate the rules and write them to files range-partitioned and sorted by digest.

    The files persist for the lifetime of the application, since executors added later fetch them.
    """
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = substr("rule", length(host) + 1)
    verdict = col("verdict")
    verdict_error = raise_error(concat(lit("neither allow nor block: "), verdict))
    is_blocked = when(verdict.isin("allow", "block"), verdict == "block").otherwise(
        verdict_error
    )
    distinct_df = (
        rules.filter((host != "") & verdict.isNotNull())
        .groupBy(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max(is_blocked).alias("blocked"))
    )
    sorted_df = distinct_df.withColumn("digest", xxhash64("rule")).orderBy("digest")
    return materialize(
        sorted_df, create_scratch_folder(rules.sparkSession, lasting=True)
    )


def _candidate_rules(shapes: Sequence[tuple[int, int]]) -> Column:
    """Build a URL's candidate rules from (host label count, path length) pairs, by precedence."""
    shapes_sql = ", ".join(
        f"({labels}, {path_length})" for labels, path_length in shapes
    )
    applicable_shapes = F.filter(
        expr(f"array({shapes_sql})").cast("array<struct<labels int, path_length int>>"),
        lambda shape: (shape.labels <= size(split("host", r"\.")))
        & (shape.path_length <= length("path")),
    )

    def build_probe(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape.labels)
        rule = concat(domain, left("path", shape.path_length))
        precedence = struct(length(rule).alias("length"), shape.labels.alias("labels"))
        return struct(
            precedence.alias("strength"),
            rule.alias("rule"),
            xxhash64(rule).alias("digest"),
        )

    return sort_array(transform(applicable_shapes, build_probe), asc=False)


def _match_by_search(parsed: DataFrame, probes: Column, index: DataFrame) -> DataFrame:
    files = index.inputFiles()
    for file in files:
        parsed.sparkSession.sparkContext.addFile(file)
    search = partial(_search_index_files, [file.rpartition("/")[2] for file in files])
    return parsed.withColumn(
        "match", apply_arrow_udf(search, "rule string, blocked boolean", probes)
    )


def _match_by_join(parsed: DataFrame, probes: Column, index: DataFrame) -> DataFrame:
    candidates_df = materialize(
        parsed.select("host", "path").distinct().select("*", inline(probes))
    )
    matches_df = (
        lookup(candidates_df, index.select("rule", "blocked"), "rule")
        .groupBy("host", "path")
        .agg(max_by(struct("rule", "blocked"), "strength").alias("match"))
    )
    return lookup(parsed, matches_df, ["host", "path"], "left")


def _search_index_files(names: Sequence[str], probes: pa.Array) -> pa.Array:
    return find_first_match(
        [_memory_map_segment(SparkFiles.get(name)) for name in names], probes
    )


def find_first_match(segments: Sequence[pa.RecordBatch], probes: pa.Array) -> pa.Array:
    """Return (rule, blocked) for the first (rule, digest) of each list found in any segment."""
    flat_probes, counts = flatten_lists(probes)
    sort_order = np.argsort(flat_probes.field("digest").to_numpy())
    probe_digests = flat_probes.field("digest").to_numpy()[sort_order]
    is_found, is_blocked = np.zeros((2, len(flat_probes)), bool)
    for segment in filter(len, segments):
        digests = segment["digest"].to_numpy()
        probe_range = slice(
            probe_digests.searchsorted(digests[0]),
            probe_digests.searchsorted(digests[-1], "right"),
        )
        match_starts = digests.searchsorted(probe_digests[probe_range])
        match_counts = (
            digests.searchsorted(probe_digests[probe_range], "right") - match_starts
        )
        probe_idx = sort_order[probe_range].repeat(match_counts)
        entry_idx = concat_ranges(match_starts, match_counts)
        is_match = np.asarray(
            pc.equal(
                flat_probes.field("rule").take(probe_idx),
                segment["rule"].take(entry_idx),
            )
        )
        is_found[probe_idx[is_match]] = True
        is_blocked[probe_idx[is_match]] = segment["blocked"].take(entry_idx[is_match])

    hits = np.flatnonzero(is_found)
    url_idx = sequence_indices(counts)[hits]
    first_match_idx = np.full(len(counts), -1)
    first_match_idx[url_idx[run_start_mask(url_idx)]] = hits[run_start_mask(url_idx)]
    matches = to_struct_array(rule=flat_probes.field("rule"), blocked=is_blocked)
    return matches.take(pa.array(first_match_idx, mask=first_match_idx < 0))


@lru_cache(maxsize=4096)
def _memory_map_segment(parquet_file: str) -> pa.RecordBatch:
    """Memory-map an index segment that was distributed to this executor.

    The first worker to need it converts it to an Arrow IPC file, which the other workers reuse.
    """
    arrow_path = Path(f"{parquet_file}.arrow")
    if not arrow_path.exists():
        table = pq.read_table(parquet_file)
        dtypes = {
            "digest": pa.int64(),
            "rule": pa.large_string(),
            "blocked": pa.bool_(),
        }
        columns = {
            name: table[name].cast(dtype).combine_chunks()
            for name, dtype in dtypes.items()
        }
        with tempfile.NamedTemporaryFile(
            dir=arrow_path.parent, delete=False
        ) as temp_file:
            with pa.ipc.new_file(temp_file, pa.schema(dtypes)) as writer:
                writer.write_batch(pa.record_batch(columns))
        os.replace(temp_file.name, arrow_path)
    with pa.memory_map(str(arrow_path)) as mapped_file:
        return pa.ipc.open_file(mapped_file).get_batch(0)
