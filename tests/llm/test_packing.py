"""Test that packing round-trips exactly and its schedule matches a per-queue simulation."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from varloom.llm.packing import (
    TOKEN_SCALE,
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from varloom.llm.tokenizing import BatchEncoder, Vocabulary, default_tokenizer_file


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(2)
    fragments = [*"ab Z9 \n\t.,:!?'sé\xa0\x85\u2003\u3000я漢😀<"]
    fragments += ["  ", "'ll", "\n\n", "<|endoftext|>", " the"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(6000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = BatchEncoder(Vocabulary(path, largest_id=1 << 20))
    for batch in ([""], texts[:3000], texts[2000:]):
        expected = Tokenizer.from_file(path).encode_batch(
            batch, add_special_tokens=False
        )
        assert list(map(unpacked, encoder.encode(pa.array(batch)))) == [
            e.ids for e in expected
        ]


@pytest.mark.parametrize("seed", range(20))
def test_closed_form_schedule_matches_deficit_round_robin_simulation(seed):
    rng = random.Random(seed)
    totals = [300, *(rng.choice((0, 1, 40, 500)) for _ in range(5))]
    schedule = RoundRobinSchedule(
        totals, [rng.choice((0, 0.01, 0.3, 1)) for _ in totals], window=16
    )
    quanta_by_start_round = dict(zip(schedule.first_rounds, schedule.quanta))
    remaining, deficits, stream, round_index, quanta = (
        list(totals),
        [0] * len(totals),
        [],
        0,
        None,
    )
    while any(remaining):
        quanta = quanta_by_start_round.get(round_index, quanta)
        assert quanta.sum() == 16 * TOKEN_SCALE and [q > 0 for q in quanta] == [
            n > 0 for n in remaining
        ]
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= TOKEN_SCALE:
                remaining[queue], deficits[queue] = (
                    remaining[queue] - 1,
                    deficits[queue] - TOKEN_SCALE,
                )
                stream.append(queue)
        round_index += 1
    for queue in np.flatnonzero(totals):
        expected = np.flatnonzero(np.array(stream) == queue)
        assert (
            schedule.positions(queue, np.arange(totals[queue])).tolist()
            == expected.tolist()
        )


def test_sequences_match_source_proportions_and_documents_round_trip(spark, token_ids):
    rng = random.Random(4)
    sources = ["web", "web", "books", "code", "forum", "news"]
    texts = (
        " ".join(corpora.random_words(rng, rng.randint(0, 300))) for _ in range(240)
    )
    rows = [(i, text, sources[i % 6]) for i, text in enumerate(texts)]
    options = {
        "window": 256,
        "proportions": {"books": 0.4, "web": 0.125},
        "max_queues": 1,
    }
    packed_df = pack_documents(corpora.documents(spark, rows), **options)
    pieces = sorted(packed_df.collect())

    tokens_by_doc = defaultdict(list)
    token_counts = Counter()
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpacked(piece.ids)
        token_counts[piece.sequence_id, piece.source] += piece.length
    assert tokens_by_doc == {doc_id: token_ids(text) for doc_id, text, _ in rows}
    *full_lengths, last_length = sequence_lengths(pieces)
    assert set(full_lengths) == {256} and last_length <= 256

    book_sequence_ids = range(
        max(sequence_id for sequence_id, source in token_counts if source == "books")
        - 1
    )
    for source, proportion in options["proportions"].items():
        errors = [
            token_counts[sequence_id, source] - 256 * proportion
            for sequence_id in book_sequence_ids
        ]
        assert len(errors) > 50 and max(map(abs, errors)) < 3 and abs(sum(errors)) < 3

    sequences = (
        assemble_sequences(packed_df, window=256, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    ordered_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    expected_tokens = unpacked(b"".join(piece.ids for piece in ordered_pieces)) + [
        7
    ] * (256 - last_length)
    assert unpacked(b"".join(sequence.ids for sequence in sequences)) == expected_tokens
    repacked_df = pack_documents(
        corpora.documents(spark, rows[::-1]).repartition(3), **options
    )
    assert sorted(repacked_df.collect()) == pieces


def test_handles_edge_case_rows(spark, token_ids):
    rows = corpora.make_edge_case_rows()
    pieces = pack_documents(
        corpora.with_conflicting_columns(corpora.documents(spark, rows))
    ).collect()
    expected = Counter((doc_id, len(token_ids(text))) for doc_id, text, _ in rows)
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == expected
    lengths = sequence_lengths(pieces)
    assert set(lengths[:-1]) == {1024} and sum(lengths) == sum(
        n for _, n in expected.elements()
    )


def test_handles_empty_input(spark):
    assert pack_documents(corpora.documents(spark, [])).collect() == []
