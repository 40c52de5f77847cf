"""Group documents with similar word shingles using an exact join on PartEnum signatures.

1. Deduplicate identical shingle sets, keeping the first document of each.
2. Shuffle all signatures once to count how many each document shares with any other. Discard
   documents that share too few to have a match.
3. Order each remaining document's signatures by rarity and keep the shortest prefix guaranteed to
   overlap with every match. This prevents boilerplate from creating large buckets.
4. Verify each bucket's members against a single leader, which connects a group of near-duplicates
   in time linear in its size.
5. Pair members that are still outside their bucket's largest class with the rest of the bucket.
   Every similar pair is therefore either verified or already in the same class.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, from_json, row_number, struct

from varloom.llm import documents
from varloom.llm.bloom import bloom_prefilter, split_by_keys
from varloom.llm.documents import DOC_KEY_TYPE
from varloom.llm.partenum import PARTS, SKETCH_WORDS, PartEnum, parity_sketch
from varloom.llm.scratch import written_result
from varloom.llm.words import to_list_array, mix64, iter_slices
from varloom.operators.components import connected_components
from varloom.operators.hot_keys import HotKeys
from varloom.operators.partitioning import repartition_without_coalescing
from varloom.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]


def find_similarity_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its class).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set is
    its distinct sequences of `shingle_words` consecutive words, or a single shingle of all its
    words if it has fewer. Two documents are linked if the Jaccard similarity of their sets is at
    least `threshold`, and a class is a connected component of these links.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated.
    Duplicate rows each get a result. Null ids sort last, so a class has a null `component_id` only
    if all its ids are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scheme = PartEnum(shingle_words, documents.to_exact_fraction(threshold))
    return _classes(documents.select_keyed_texts(docs), scheme).select(
        documents.doc_id_from_key("doc").alias("doc_id"),
        col("size").alias("n_shingles"),
        documents.doc_id_from_key("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_similarity_classes` class.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    scheme = PartEnum(shingle_words, documents.to_exact_fraction(threshold))
    classes = (
        _classes(documents.select_keyed_texts(docs), scheme)
        .groupBy("doc", "first")
        .count()
    )
    duplicates = materialize(
        classes.filter("doc <> first OR count > 1"), "near-duplicates"
    )
    candidate_rows, unique_rows = split_by_keys(
        documents.wrap_rows(docs), duplicates.select("doc")
    )
    deduplicated = candidate_rows.dropDuplicates(["doc"]).join(
        duplicates.filter("doc <> first"), "doc", "left_anti"
    )
    return documents.unwrap_rows(unique_rows.unionByName(deduplicated))


@written_result
def _classes(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each row's `doc`, its shingle set `size` and the `first` document in its class."""
    schema = f"doc {DOC_KEY_TYPE}, size bigint, digest binary, must_share bigint"
    summaries = materialize(
        texts.mapInArrow(partial(_summarize_shingle_sets, scheme), schema),
        "shingle-sets",
    )
    distinct_sets = summaries.filter("size > 0").groupBy("digest", "must_share")
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc").alias("doc"), count("*").alias("count")), "sets"
    )

    candidate_keys = distinct_sets.join(
        _count_shared_signatures(texts, scheme), expr("doc.id = id")
    )
    candidate_keys = candidate_keys.filter("shared >= must_share").selectExpr(
        "doc", "count AS copies"
    )
    candidate_keys = materialize(candidate_keys, "promising")
    candidates = bloom_prefilter(texts, candidate_keys.select("doc")).dropDuplicates(
        ["doc"]
    )
    candidates = materialize(candidates.join(candidate_keys, "doc"), "promising-texts")

    postings = _prefix_postings(candidates, scheme)
    links = _verified(_leader_pairs(postings, scheme.share), candidates, scheme)
    cross_class_pairs = _pairs_across_classes(
        postings, _first_reachable(links), candidates, scheme
    )
    roots = _first_reachable(
        links.union(_verified(cross_class_pairs, candidates, scheme))
    )

    digest_roots = distinct_sets.join(roots, "doc", "left").selectExpr(
        "digest", "nvl(first, doc) AS first"
    )
    hot_keys = HotKeys(distinct_sets.select("digest", "count"))
    assignments = hot_keys.join(
        summaries.filter("size > 0"), digest_roots, by=["doc"]
    ).select("doc", "size", "first")
    return assignments.union(summaries.filter("size = 0").select("doc", "size", "doc"))


def _count_shared_signatures(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Count, per document `id`, the signatures that are `shared` with any other row."""
    signatures = texts.select("doc.id", "text").mapInArrow(
        partial(_generate_salted_signatures, scheme),
        "signature bigint, id bigint, salt int",
    )
    frequency = count("*").over(Window.partitionBy("signature", "salt"))
    shared = signatures.withColumn("holders", frequency).filter(
        "holders > 1 OR salt > 0"
    )
    return shared.groupBy("id").agg(count("*").alias("shared"))


@written_result
def _prefix_postings(candidates: DataFrame, scheme: PartEnum) -> DataFrame:
    """Build postings for each document's signature prefix, which any match must overlap.

    `apart` is a lower bound on the number of shingles by which a match differs, if this is the
    rarest signature the two share. `rank` is lowest for the most likely original: the text with
    the most exact duplicates, then the one with the least unique content.
    """
    schema = f"""doc {DOC_KEY_TYPE}, copies bigint, size bigint, band bigint, reach bigint,
        signatures array<bigint>"""
    banded = materialize(
        candidates.mapInArrow(partial(_generate_band_signatures, scheme), schema),
        "bands",
    )
    signatures = banded.selectExpr(
        "* EXCEPT (signatures)",
        f"2 * size(signatures) DIV {PARTS} AS all_apart",
        "posexplode(signatures) AS (slot, signature)",
    )
    counts = materialize(
        signatures.groupBy("signature").count().filter("count > 1"), "shared"
    )
    shared = repartition_without_coalescing(
        HotKeys(counts).join(signatures, counts, by=["doc"]), "doc", "band"
    )

    # A group implies at least two differences if no signatures match, and one if only some do.
    band_window = Window.partitionBy("doc", "band")
    frequency_desc = [desc("count"), desc("signature")]
    group_window = Window.partitionBy("doc", "band", expr(f"slot DIV {PARTS}")).orderBy(
        *frequency_desc
    )
    bound_reduction = row_number().over(group_window).isin(1, PARTS).cast("int")
    return (
        shared.withColumn("saved", bound_reduction)
        .withColumn(
            "apart",
            col("all_apart")
            - F.sum("saved").over(band_window.orderBy(*frequency_desc)),
        )
        .withColumn("nearest", F.min("apart").over(band_window))
        .filter("apart <= reach")
        .selectExpr(
            "signature", "doc", "size", "apart", "struct(-copies AS c, nearest) AS rank"
        )
    )


def _may_be_similar(share: Fraction, min_distance: str = "0") -> str:
    """Build a SQL predicate: can sets differing by at least `min_distance` shingles be similar?"""
    lower_bound = (
        f"greatest(abs(size - other_size), apart, other_apart, {min_distance})"
    )
    num, denom = share.numerator, share.denominator
    return f"{lower_bound} * {denom + num} <= (size + other_size) * {denom - num}"


@written_result
def _leader_pairs(postings: DataFrame, share: Fraction) -> DataFrame:
    """Pair each bucket member with the bucket's leader, if the two may be similar."""
    leader = F.min(struct("rank", "doc", "size", "apart")).alias("leader")
    buckets = postings.groupBy("signature").agg(leader)
    leaders = buckets.selectExpr(
        "signature",
        *(f"leader.{name} AS other_{name}" for name in ("doc", "size", "apart")),
    )
    joined = HotKeys.of(postings, "signature").join(
        postings.drop("rank"), leaders, by=["doc"]
    )
    pairs = joined.filter(f"doc <> other_doc AND {_may_be_similar(share)}")
    return pairs.select("doc", "other_doc").distinct()


@written_result
def _pairs_across_classes(
    postings: DataFrame, reached: DataFrame, candidates: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Find candidate pairs that share a bucket but are currently in different classes."""
    members = postings.join(reached, "doc", "left").selectExpr(
        "signature", "doc", "size", "apart", "nvl(first, doc) AS class"
    )
    mixed_buckets = (
        members.groupBy("signature", "class")
        .count()
        .groupBy("signature")
        .agg(
            expr("max(struct(count, class)) AS largest"), F.sum("count").alias("count")
        )
        .filter("largest.count < count")
        .selectExpr("signature", "count", "largest.class AS largest")
    )
    mixed_buckets = materialize(mixed_buckets, "contested-buckets")
    hot_keys = HotKeys(mixed_buckets.select("signature", "count"))
    sketches = candidates.mapInArrow(
        partial(_compute_sketches, scheme), f"doc {DOC_KEY_TYPE}, sketch array<bigint>"
    )
    members = (
        hot_keys.join(
            bloom_prefilter(members, mixed_buckets.select("signature")),
            mixed_buckets,
            by=["doc"],
        )
        .selectExpr(*members.columns, "class <> largest AS outside")
        .join(sketches, "doc")
    )
    members = materialize(members, "contested-members")

    rename_map = {
        name: f"other_{name}" for name in members.columns if name != "signature"
    }
    joined = hot_keys.join(
        members, members.filter("outside").withColumnsRenamed(rename_map), by=["doc"]
    )
    hamming_terms = (
        f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH_WORDS)
    )
    return (
        joined.filter(_may_be_similar(scheme.share, " + ".join(hamming_terms)))
        .filter("class <> other_class AND (NOT outside OR doc < other_doc)")
        .select("doc", "other_doc")
        .distinct()
    )


@written_result
def _verified(pairs: DataFrame, candidates: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    texts = candidates.select("doc", "text")
    pair_texts = pairs
    for join_key, text_col, salt_key in (
        ("doc", "text", "other_doc"),
        ("other_doc", "other_text", "doc"),
    ):
        pair_texts = HotKeys.of(pairs, join_key).join(
            pair_texts, texts.toDF(join_key, text_col), by=[salt_key]
        )
    return pair_texts.mapInArrow(
        partial(_filter_similar_pairs, scheme),
        f"doc {DOC_KEY_TYPE}, other_doc {DOC_KEY_TYPE}",
    )


@written_result
def _first_reachable(links: DataFrame) -> DataFrame:
    """Map each linked `doc` to the `first` document in its connected component."""
    edges = links.selectExpr("to_json(doc) AS a", "to_json(other_doc) AS b")
    nodes = connected_components(edges).select(
        from_json("node", DOC_KEY_TYPE), "component"
    )
    nodes = materialize(nodes.toDF("doc", "component"), "components")
    roots = nodes.groupBy("component").agg(F.min("doc").alias("first"))
    return (
        HotKeys.of(nodes, "component").join(nodes, roots, by=["doc"]).drop("component")
    )


def _iter_shingle_sets(
    scheme: PartEnum, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice], scheme.shingle_sets(batch["text"][row_slice])


def _summarize_shingle_sets(scheme: PartEnum, batches: Batches) -> Batches:
    for batch, shingle_sets in _iter_shingle_sets(scheme, batches):
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    shingles.sum().tobytes() + mix64(shingles).sum().tobytes()
                    for shingles in shingle_sets
                ],
                "must_share": pa.array(
                    [scheme.must_share(len(shingles)) for shingles in shingle_sets],
                    pa.int64(),
                ),
            }
        )


def _generate_salted_signatures(scheme: PartEnum, batches: Batches) -> Batches:
    """Yield all signatures, salting occurrences after the second, which are known to be shared."""
    for batch, shingle_sets in _iter_shingle_sets(scheme, batches):
        row_signatures = [
            (row_index, scheme.signatures(shingles, band))
            for row_index, shingles in enumerate(shingle_sets)
            for band in scheme.reaches(len(shingles))
        ]
        if row_signatures:
            row_indices, signature_arrays = zip(*row_signatures)
            signatures = np.concatenate(signature_arrays).view(np.int64)
            order = np.argsort(signatures)
            signatures = signatures[order]
            salts = np.zeros(len(order), dtype=np.int32)
            salts[2:] = np.where(signatures[2:] == signatures[:-2], order[2:] + 1, 0)
            ids = batch["id"].take(
                np.repeat(row_indices, list(map(len, signature_arrays)))[order]
            )
            yield pa.record_batch({"signature": signatures, "id": ids, "salt": salts})


def _generate_band_signatures(scheme: PartEnum, batches: Batches) -> Batches:
    for batch, shingle_sets in _iter_shingle_sets(scheme, batches):
        row_indices, sizes, bands, max_distances, signature_arrays = zip(
            *(
                (
                    row_index,
                    len(shingles),
                    band,
                    max_distance,
                    scheme.signatures(shingles, band),
                )
                for row_index, shingles in enumerate(shingle_sets)
                for band, max_distance in scheme.reaches(len(shingles)).items()
            )
        )
        doc_metadata = batch.select(["doc", "copies"]).take(list(row_indices))
        yield pa.record_batch(
            [
                *doc_metadata.columns,
                *map(pa.array, (sizes, bands, max_distances)),
                to_list_array(signature_arrays),
            ],
            names=["doc", "copies", "size", "band", "reach", "signatures"],
        )


def _compute_sketches(scheme: PartEnum, batches: Batches) -> Batches:
    for batch, shingle_sets in _iter_shingle_sets(scheme, batches):
        sketches = to_list_array([parity_sketch(shingles) for shingles in shingle_sets])
        yield pa.record_batch({"doc": batch["doc"], "sketch": sketches})


def _filter_similar_pairs(scheme: PartEnum, batches: Batches) -> Batches:
    for batch, shingle_sets in _iter_shingle_sets(scheme, batches):
        is_similar = list(
            map(scheme.similar, shingle_sets, scheme.shingle_sets(batch["other_text"]))
        )
        yield batch.select(["doc", "other_doc"]).filter(is_similar)
