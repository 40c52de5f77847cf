"""Pack documents into training sequences that each follow a target source mixture.

Each source is a token queue scheduled by deficit round-robin. In every round, a queue is credited
its share of a window, emits as many whole tokens as its credit covers, and carries the remainder
into the next round as its deficit. When a queue is exhausted, its share is split among the others.

A queue's credit before any round has a closed form. Each task can therefore use a small table to
compute the same deficits that a sequential pass over all partitions would have reached at its
documents, and only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from varloom.llm.documents import doc_key, doc_id_from_key, sanitize_text
from varloom.llm.scratch import written_result
from varloom.llm.tokenizing import BatchEncoder, Vocabulary, default_tokenizer_file
from varloom.llm.words import concat_bytes, concat_ranges, iter_slices
from varloom.operators.ordering import running_sum
from varloom.operators.partitioning import repartition_without_coalescing

TOKEN_SCALE = 1 << 16
"""Credit cost of one token. Credit uses integer arithmetic so that all tasks agree on it."""

PIECE_SCHEMA = """doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


class RoundRobinSchedule:
    """A deficit round-robin schedule, split into *phases* that end when a queue is exhausted."""

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self.window = window
        self.totals = np.array(totals, dtype=np.int64)
        credit = np.zeros_like(self.totals)
        first_round = 0
        phases = []
        while (remaining := np.maximum(self.totals * TOKEN_SCALE - credit, 0)).any():
            active_weights = np.where(remaining > 0, np.maximum(weights, 1e-300), 0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * TOKEN_SCALE
            ).astype(np.int64)
            quanta[quanta.argmax()] -= quanta.sum() - window * TOKEN_SCALE
            phases.append((first_round, credit, quanta))
            num_rounds = (-(-remaining[remaining > 0] // quanta[remaining > 0])).min()
            credit = credit + num_rounds * quanta
            first_round = first_round + num_rounds
        self.first_rounds, self.credits, self.quanta = (
            np.array([phase[field] for phase in phases]) for field in range(3)
        )

    def positions(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Map token indices within a queue to positions in the interleaved output stream."""
        required_credit = (token_indices + 1) * TOKEN_SCALE
        phases = np.searchsorted(self.credits[:, queue], required_credit) - 1
        rounds = (required_credit - self.credits[:, queue][phases] - 1) // self.quanta[
            :, queue
        ][phases]
        round_starts = np.flatnonzero(
            np.diff(rounds + self.first_rounds[phases], prepend=-1)
        )
        phases = phases[round_starts]
        rounds = rounds[round_starts]
        offsets = np.zeros(len(round_starts), dtype=np.int64)
        for other_queue, total in enumerate(self.totals):
            if other_queue != queue:
                visits = rounds + (other_queue < queue)
                credit = (
                    self.credits[phases, other_queue]
                    + visits * self.quanta[phases, other_queue]
                )
                offsets += np.minimum(credit // TOKEN_SCALE, total)
        return token_indices + np.repeat(
            offsets, np.diff(round_starts, append=len(token_indices))
        )


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    proportions: Mapping[str, float] | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of `window` tokens.

    `proportions` sets each listed source's share of every window. Unlisted sources split the
    remainder by token count, so by default every window matches the corpus mixture. The
    `max_queues` largest unlisted sources get their own queue and the rest share one. `seed`
    controls the shuffle of documents within each queue.

    Returns one row per piece: `doc_id`, `source`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset`, and its `ids` as little-endian uint32.
    Each document is tokenized in full and followed by `end_id`; null or empty text yields only
    that id. A null source is treated as "". All rows are packed, including duplicates and null
    ids. Other columns are ignored, and empty input gives an empty result.
    """
    proportions = dict(proportions or {})
    if (
        window < 1
        or min(proportions.values(), default=0) < 0
        or sum(proportions.values()) > 1.0001
    ):
        raise ValueError(
            "the window must be positive, and proportions must be shares of 1"
        )
    vocabulary = Vocabulary(tokenizer_file or default_tokenizer_file(), end_id)
    encoded = _token_ids(docs, vocabulary, end_id, seed)

    sources, schedule = _plan_queues(encoded, proportions, window, max_queues)
    queue = array_position(lit(sources).cast("array<string>"), col("source"))
    end_offsets = running_sum(
        encoded.select("row", "draw", "doc_tokens", queue.alias("queue")),
        "doc_tokens",
        keys=["queue"],
        blocks=["shiftright(draw, 54)"],
        order=["draw", "row"],
        name="queue_end",
    )
    queued_docs = repartition_without_coalescing(encoded, "row").join(
        end_offsets.select("row", "queue", "queue_end"), "row"
    )
    return queued_docs.mapInArrow(
        partial(_split_batches, schedule, vocabulary.dtype), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `tokens` count, `doc_ids` and padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, lit(4 * window), lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.doc_id").alias("doc_ids"),
        padded_ids.alias("ids"),
    )


@written_result
def _token_ids(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, seed: int
) -> DataFrame:
    """Tokenize documents into `ids`, adding a seeded sort key `draw` and a unique `row` id."""
    texts = docs.select(
        doc_key(),
        sanitize_text("source").alias("source"),
        sanitize_text().alias("text"),
    )
    sort_key = xxhash64(lit(seed), "doc").alias("draw")
    encoded = texts.select(
        doc_id_from_key("doc").alias("doc_id"), "source", sort_key, "text"
    ).mapInArrow(
        partial(_encode_batches, vocabulary, end_id),
        "doc_id bigint, source string, draw bigint, doc_tokens bigint, ids binary",
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _plan_queues(
    encoded: DataFrame, proportions: Mapping[str, float], window: int, max_queues: int
) -> tuple[list[str], RoundRobinSchedule]:
    """Return the sources for queues 1, 2, ... and the schedule. Queue 0 holds all other sources."""
    source_totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    listed_first = col("source").isin(list(proportions)).desc()
    ranked_sources = source_totals.orderBy(listed_first, desc("tokens"), "source")
    token_counts = dict(
        sorted(ranked_sources.limit(len(proportions) + max_queues).collect())
    )
    total_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0

    unlisted_tokens = total_tokens - sum(
        token_counts.get(source, 0) for source in proportions
    )
    token_weight = max(1 - sum(proportions.values()), 0) / max(unlisted_tokens, 1)
    queue_sizes = {None: total_tokens - sum(token_counts.values()), **token_counts}
    weights = [
        proportions.get(source, count * token_weight)
        for source, count in queue_sizes.items()
    ]
    return list(token_counts), RoundRobinSchedule(
        list(queue_sizes.values()), weights, window
    )


def _encode_batches(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = vocabulary.dtype
    encoder, end_bytes = None, np.array([end_id], dtype).tobytes()
    for batch in batches:
        encoder = encoder or BatchEncoder(vocabulary)
        for row_slice in iter_slices(batch["text"]):
            ids = [
                text_ids + end_bytes
                for text_ids in encoder.encode(batch["text"][row_slice])
            ]
            token_counts = pa.array(
                [len(id_bytes) // dtype.itemsize for id_bytes in ids]
            )
            metadata = (
                batch[row_slice]
                .drop_columns("text")
                .append_column("doc_tokens", token_counts)
            )
            yield metadata.append_column("ids", pa.array(ids))
    # The worker is reused after this task, and Arrow would otherwise retain the cache's memory.
    del encoder
    pa.default_memory_pool().release_unused()


def _split_batches(
    schedule: RoundRobinSchedule, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues = batch["queue"].to_numpy()
        for queue in np.unique(queues):
            queue_docs = batch.filter(queues == queue)
            for row_slice in iter_slices(queue_docs["ids"], 256 << 10):
                yield _split_queue_documents(
                    queue_docs[row_slice], schedule, queue, dtype
                )


def _split_queue_documents(
    docs: pa.RecordBatch, schedule: RoundRobinSchedule, queue: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split one queue's documents at queue switches and window boundaries."""
    token_counts = docs["doc_tokens"].to_numpy()
    doc_starts = np.cumsum(token_counts) - token_counts
    positions = schedule.positions(
        queue, concat_ranges(docs["queue_end"].to_numpy() - token_counts, token_counts)
    )
    piece_starts = (np.diff(positions, prepend=0) != 1) | (
        positions % schedule.window == 0
    )
    piece_starts[doc_starts] = True
    piece_starts = np.flatnonzero(piece_starts)
    doc_indices = np.searchsorted(doc_starts, piece_starts, side="right") - 1
    bounds = np.append(piece_starts, len(positions))
    ids = np.frombuffer(concat_bytes(docs["ids"])[0], dtype).astype("<u4")
    buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": positions[piece_starts] // schedule.window,
            "offset": positions[piece_starts] % schedule.window,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_starts), buffers),
        }
    )
