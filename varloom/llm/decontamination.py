"""Detect benchmark items in documents, even when their sentences have been reordered.

A *seed* is the hash of an n-gram of `min_match` words, and every tile starts with one. Documents
emit only the seeds that pass a fixed-size (8 MiB) Bloom filter of the benchmark, so no text is
shuffled. The seeds are joined to the items, and greedy string tiling runs on each candidate pair
that could reach the coverage threshold. Words outside the shared seeds cannot be part of a tile,
so tiling needs only a document's seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    flatten,
    posexplode,
    size,
    when,
)

from varloom.llm import documents
from varloom.llm.bloom import BLOOM_SHIFTS, BLOOM_WORD_BITS, build_bloom_filter
from varloom.llm.documents import DOC_KEY_TYPE
from varloom.llm.scratch import written_result
from varloom.llm.tiling import greedy_string_tiling
from varloom.llm.words import Words, to_list_array, iter_slices, rolling_hashes
from varloom.operators.hot_keys import HotKeys
from varloom.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_TILE_FIELDS = ("item_word", "doc_word", "length")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find (`doc_id`, `item_id`) pairs whose tiles cover at least `min_coverage` of the item's words.

    Words are lowercased alphanumeric tokens, and a tile spans at least `min_match` of them.
    Each pair includes its `coverage` and its `tiles`, longest first, with zero-based word offsets.
    On either side, texts that are null, empty or shorter than `min_match` words never match, and
    long texts are not truncated. Rows are deduplicated by id and text, null ids are treated like
    any other id, extra columns are ignored, and the result is empty if either input is empty.
    """
    overlaps = _overlaps(
        docs, benchmark, min_match, documents.to_exact_fraction(min_coverage)
    )
    id_columns = documents.doc_id_from_key("doc").alias(
        "doc_id"
    ), documents.doc_id_from_key("item").alias("item_id")
    return overlaps.select(*id_columns, "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Add a `contaminated` flag to every row of `docs`, using the criteria of `find_overlaps`.

    `item_id` and `coverage` describe the item with the highest coverage, breaking ties by smallest
    id; they are null and 0 for clean rows. Columns with these names are replaced; others pass through.
    """
    overlaps = _overlaps(
        docs, benchmark, min_match, documents.to_exact_fraction(min_coverage)
    )
    best_matches = overlaps.groupBy("doc").agg(
        F.max("coverage").alias("coverage"),
        expr("min_by(item, (-coverage, item)) AS item"),
    )
    return documents.unwrap_rows(
        documents.join_findings(docs, best_matches),
        contaminated=col("item").isNotNull(),
        coverage=expr("nvl(coverage, 0D)"),
        item_id=documents.doc_id_from_key("item"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows of `docs` that `find_overlaps` matches to an item; return the rest unchanged."""
    overlaps = _overlaps(
        docs, benchmark, min_match, documents.to_exact_fraction(min_coverage)
    )
    docs_with_counts = documents.join_findings(docs, overlaps.groupBy("doc").count())
    return documents.unwrap_rows(docs_with_counts.filter("count IS NULL"))


@written_result
def _overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, share: Fraction
) -> DataFrame:
    if min_match < 1:
        raise ValueError("a tile needs at least one word")
    items = (
        benchmark.select(
            documents.doc_key("item_id").alias("item"), documents.sanitize_text()
        )
        .toDF("item", "text")
        .distinct()
        .mapInArrow(
            partial(_hash_items, min_match),
            f"item {DOC_KEY_TYPE}, words array<bigint>, seeds array<bigint>",
        )
        .selectExpr(
            "*",
            f"(size(words) * {share.numerator}L - 1) DIV {share.denominator} + 1 AS needed",
        )
    )
    items = materialize(items, "items")
    item_seeds = materialize(_extract_item_seeds(items, min_match), "item-seeds")
    hits = _find_document_seeds(
        documents.select_keyed_texts(docs), item_seeds, min_match
    )

    selective_seeds = item_seeds.filter("telling").select("seed", "item")
    candidate_pairs = HotKeys.of(hits, "seed").join(
        hits.select("seed", "doc"), selective_seeds, by=["doc"]
    )
    candidate_pairs = materialize(
        candidate_pairs.select("doc", "item").distinct(), "seeded-pairs"
    )
    hot_items = HotKeys.of(candidate_pairs, "item")
    shared_seeds = (
        hot_items.join(candidate_pairs, item_seeds, by=["doc"])
        .join(hits, ["doc", "seed"])
        .groupBy("doc", "item", "needed")
        .agg(collect_set(array("item_word", "doc_word")).alias("shared"))
        .filter(size("shared") * min_match >= col("needed"))
    )
    tile_type = ", ".join(f"{name}: bigint" for name in _TILE_FIELDS)
    tile_udf = arrow_udf(
        lambda words, offsets: _tile_pairs(min_match, words, offsets),
        f"array<struct<{tile_type}>>",
    )
    return (
        hot_items.join(shared_seeds, items.select("item", "words"), by=["doc"])
        .withColumn("tiles", tile_udf.asNondeterministic()("words", flatten("shared")))
        .withColumn("covered", expr("aggregate(tiles.length, 0L, (sum, n) -> sum + n)"))
        .filter("covered >= needed")
        .selectExpr("doc", "item", "covered / size(words) AS coverage", "tiles")
    )


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each item's distinct seeds with their first offset; `telling` flags selective ones.

    An item's most frequent seeds across the benchmark, such as template boilerplate, are excluded
    from candidate generation as long as their combined coverage stays below the threshold.
    """
    seeds = items.select(
        "item", "needed", posexplode("seeds").alias("item_word", "seed")
    )
    seed_counts = seeds.groupBy("seed").count()
    item_window = Window.partitionBy("item")
    # Each word takes the highest count of the seeds covering it; the last seed accounts for
    # the final `min_match` words.
    covering_window = item_window.orderBy("item_word").rowsBetween(1 - min_match, 0)
    is_last = col("item_word") == F.max("item_word").over(item_window)
    return (
        HotKeys(seed_counts)
        .join(seeds, seed_counts, by=["item"])
        .withColumn("common", F.max("count").over(covering_window))
        .withColumn("words", when(is_last, min_match).otherwise(1))
        .withColumn("covered", F.sum("words").over(item_window.orderBy(desc("common"))))
        .withColumn(
            "limit", F.max(expr("IF(covered >= needed, common, 0)")).over(item_window)
        )
        .groupBy(
            "item", "needed", "seed", (col("count") <= col("limit")).alias("telling")
        )
        .agg(F.min("item_word").cast("long").alias("item_word"))
    )


def _find_document_seeds(
    texts: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each document `seed` that passes the benchmark Bloom filter, with its `doc_word` offset."""
    nonzero_words = build_bloom_filter(item_seeds, col("seed")).toArrow()
    bloom = np.zeros(1 << BLOOM_WORD_BITS, dtype=np.int64)
    bloom[nonzero_words["_word"].to_numpy()] = nonzero_words["_bits"].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))
    schema = f"doc {DOC_KEY_TYPE}, doc_word bigint, seed bigint"
    return materialize(
        texts.mapInArrow(
            partial(_probe_bloom_filter, bloom_broadcast, min_match), schema
        ),
        "seed-hits",
    )


def _hash_items(min_match: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = Words.alphanumeric(batch["text"][row_slice])
            hashes = words.hashes()
            hashes_per_item = [
                hashes[start:end] for start, end in pairwise(words.bounds)
            ]
            seeds = to_list_array(
                [
                    rolling_hashes(item_hashes, min_match)
                    for item_hashes in hashes_per_item
                ]
            )
            yield pa.record_batch(
                {
                    "item": batch["item"][row_slice],
                    "words": to_list_array(hashes_per_item),
                    "seeds": seeds,
                }
            )


def _probe_bloom_filter(bloom: Broadcast, min_match: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = Words.alphanumeric(batch["text"][row_slice])
            seeds = rolling_hashes(words.hashes(), min_match)
            bloom_words = bloom.value[seeds >> (64 - BLOOM_WORD_BITS)]
            starts = np.flatnonzero(bloom_words)
            for shift in BLOOM_SHIFTS:
                starts = starts[
                    bloom_words[starts] >> (seeds[starts] >> shift & 63) & 1 == 1
                ]
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            hits = {
                "doc": batch["doc"][row_slice].take(doc_indices),
                "doc_word": starts - words.bounds[doc_indices],
                "seed": seeds[starts].view(np.int64),
            }
            yield pa.record_batch(hits).filter(
                starts + min_match <= words.bounds[doc_indices + 1]
            )


def _tile_pairs(min_match: int, items: pa.Array, seed_offsets: pa.Array) -> pa.Array:
    tiles = [
        _tile_item(
            words.values.to_numpy().view(np.uint64),
            offsets.values.to_numpy(),
            min_match,
        )
        for words, offsets in zip(items, seed_offsets)
    ]
    return pa.array(
        tiles, pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
    )


def _tile_item(
    item_hashes: np.ndarray, seed_offsets: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document spans reconstructed from their shared seeds.

    `seed_offsets` interleaves each seed's start offset in the item and in the document. Gaps
    between spans are marked with the sentinel 0, which is never a word hash.
    """
    item_starts = seed_offsets[0::2, None]
    doc_starts = seed_offsets[1::2, None]
    ngram_offsets = np.arange(min_match)
    doc_positions = np.unique(doc_starts + np.arange(min_match + 1))
    excerpt = np.zeros(len(doc_positions), dtype=np.uint64)
    excerpt[np.searchsorted(doc_positions, doc_starts + ngram_offsets)] = item_hashes[
        item_starts + ngram_offsets
    ]
    return [
        (p, int(doc_positions[t]), length)
        for p, t, length in greedy_string_tiling(item_hashes, excerpt, min_match)
    ]
