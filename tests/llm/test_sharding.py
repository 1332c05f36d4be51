import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from martwright.llm.reports import document_shards
from martwright.llm.sharding import (
    HashRing,
    assign_shards,
    shard_capacities,
    write_shards,
)
from tests.llm.corpus import table
from tests.support.compare import collect_sorted_rows


def contiguous_shard_slots(sizes):
    return [(shard, slot) for shard, size in enumerate(sizes) for slot in range(size)]


def test_shards_are_balanced_with_contiguous_slots(spark, corpus):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in table(corpus)}
    sharded_df = document_shards(spark, corpus)
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = [len(texts) // 8 + (shard < len(texts) % 8) for shard in range(8)]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == contiguous_shard_slots(
        sizes
    )


def test_duplicate_texts_share_a_shard(spark, given):
    assignments = set(
        collect_sorted_rows(document_shards(spark, given), "text_crc32", "shard")
    )
    assert (
        len(assignments)
        == len({row["text"] for row in table(given)})
        < len(table(given))
    )


def test_adding_a_shard_causes_near_minimal_reassignment(spark):
    docs_df = spark.range(9000).toDF("doc_id")
    before, after = (
        collect_sorted_rows(assign_shards(docs_df, n), "doc_id", "shard")
        for n in (8, 9)
    )
    assert 1000 <= sum(old != new for old, new in zip(before, after)) < 1600


def test_hot_key_overflows_and_files_preserve_slot_order(
    spark, without_broadcasts, tmp_path
):
    skewed_key = when(col("id") % 3 > 0, col("id") % 400)
    docs_df = spark.range(900).select(
        skewed_key.alias("doc_id"), lit("old").alias("shard"), lit(1)
    )
    sharded_df = assign_shards(docs_df, 6, slack=0.1)
    assert max(Counter(collect_sorted_rows(sharded_df, "shard")).values()) == 165
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(docs_df.repartition(7), 6, slack=0.1)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, written_slots)) == 900
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in written_slots
    )


@given(st.integers(0, 11), st.integers(1, 50))
@settings(deadline=None)
def test_overflow_fills_shards_in_clockwise_ring_order(arc, rows_per_shard):
    ring = HashRing(shards=4, virtual_nodes=3)
    counts = np.zeros((1, 12), np.int64)
    counts[0, arc] = 4 * rows_per_shard
    shard_order = dict.fromkeys(np.roll(ring.shards, -arc).tolist())
    runs = ring.fill(counts, shard_capacities(4 * rows_per_shard, 4, slack=0)).tolist()
    assert runs == [
        [n * rows_per_shard, shard, 0] for n, shard in enumerate(shard_order)
    ]
