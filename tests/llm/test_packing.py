import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.packing import (
    MAX_DEDICATED_QUEUES,
    Queue,
    Schedule,
    assemble_sequences,
    pack_documents,
)
from martwright.llm.reports import packed_pieces
from martwright.llm.settings import TOKENIZER_FILE
from martwright.llm.vocabulary import VocabularyFile
from tests.llm.corpus import generate_text, table
from tests.llm.tokenizer_libraries import library_encoder
from tests.support.compare import collect_sorted_rows
from tests.support.settings import session_settings

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return VocabularyFile.read(spark, TOKENIZER_FILE)


def reference_deficit_round_robin(queues, sequence_length, grain):
    """Run naive deficit round-robin and return the (round, offset) of each queue's tokens."""
    placements, deficits, round_no = [[] for _ in queues], [0] * len(queues), 0
    while sum(map(len, placements)) < sum(queue.tokens for queue in queues):
        free_grains, offset = sequence_length // grain, 0
        for n, (tokens, weight) in enumerate(queues):
            deficits[n] += Fraction(
                free_grains * weight, sum(queue.weight for queue in queues[n:])
            )
            num_tokens = min(int(deficits[n]) * grain, tokens - len(placements[n]))
            placements[n] += [(round_no, offset + k) for k in range(num_tokens)]
            used_grains = -(num_tokens // -grain)
            deficits[n], free_grains, offset = (
                deficits[n] - used_grains,
                free_grains - used_grains,
                offset + num_tokens,
            )
        round_no += 1
    return placements


@given(
    st.lists(
        st.builds(Queue, st.integers(1, 90), st.integers(1, 40)), min_size=1, max_size=5
    ),
    st.sampled_from([1, 4, 16]),
)
@settings(deadline=None)
def test_random_access_schedule_matches_sequential_reference(queues, grain):
    queues.sort(key=lambda queue: Fraction(-(queue.tokens // -grain), queue.weight))
    schedule = Schedule(queues, 16, grain)
    for n, expected in enumerate(reference_deficit_round_robin(queues, 16, grain)):
        positions = np.arange(queues[n].tokens)
        rounds = schedule.round_of(n, positions)
        starts, _, offsets = schedule.turns(n, rounds)
        assert list(zip(rounds, offsets + positions - starts)) == expected


def test_schedule_scales_to_a_quadrillion_tokens():
    schedule = Schedule([Queue(2**48, 2**14), Queue(3 * 2**48, 3 * 2**14)], 2048)
    last_round = schedule.round_of(1, np.array([3 * 2**48 - 1]))
    assert last_round == 2**39 - 1
    assert np.ravel(schedule.turns(1, last_round)).tolist() == [
        3 * 2**48 - 1536,
        3 * 2**48,
        512,
    ]


def test_packs_each_token_once_and_fills_sequences(spark, corpus):
    encode = library_encoder(TOKENIZER_FILE)
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"] or ""), 1], "<u4")
        for row in table(corpus)
    }
    pieces = packed_pieces(spark, corpus).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.length > 0 and piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    num_full, remainder = divmod(doc_lengths.total(), 2048)
    assert sequence_lengths == dict(
        enumerate([2048] * num_full + [remainder] * (remainder > 0))
    )


def test_sequences_follow_source_weights_regardless_of_partitioning(spark, vocabulary):
    rows = [
        (n, generate_text(n, n), ["web", "books", "unnamed", None][n % 4])
        for n in range(80)
    ]
    docs_df = spark.createDataFrame(rows + rows[:5], DOCUMENTS_SCHEMA)
    weights = {"web": 4, "books": 2, None: 1}
    pieces_df = pack_documents(docs_df, vocabulary, 1, 64, weights)
    mixtures = defaultdict(Counter)
    for sequence_id, source, length in collect_sorted_rows(
        pieces_df, "sequence_id", "source", "length"
    ):
        mixtures[sequence_id][source if source in weights else None] += length

    mixtures_with_web = [mixture for mixture in mixtures.values() if mixture["web"]][
        :-1
    ]
    for source, weight in weights.items():
        cumulative_error = np.cumsum(
            [mixture[source] - 64 * weight / 7 for mixture in mixtures_with_web]
        )
        assert len(cumulative_error) > 30 and np.abs(cumulative_error).max() < 2
    assert set(mixtures[len(mixtures) - 1]) == {None}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repacked_df = pack_documents(docs_df.repartition(5), vocabulary, 1, 64, weights)
        assert collect_sorted_rows(repacked_df) == collect_sorted_rows(pieces_df)


def test_small_sources_share_a_queue(spark, vocabulary):
    rows = [(n, "one two three", f"site{n}") for n in range(MAX_DEDICATED_QUEUES + 37)]
    pieces_df = pack_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), vocabulary, 1, 100
    )
    sequences_df = assemble_sequences(pieces_df, pad_id=0, length=100)
    assert collect_sorted_rows(sequences_df, "sequence_id", "n_tokens") == [
        (n, 100) for n in range(4)
    ]


@pytest.mark.parametrize("words, last", [(10, [257, 257, 1] + [9] * 5), (9, [257, 1])])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, vocabulary, words, last
):
    docs_df = spark.createDataFrame([(5, " a" * words, None)], DOCUMENTS_SCHEMA)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, vocabulary, 1, 8), pad_id=9, length=8
    )
    first, second = sorted(sequences_df.collect())
    assert np.frombuffer(first.ids, "<u4").tolist() == [257] * 8
    assert np.frombuffer(second.ids, "<u4").tolist() == last
    assert second.pieces == [(0, words - 7, 5, 8)]
