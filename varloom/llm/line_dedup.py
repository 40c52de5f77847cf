"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Only built-in Spark functions run on the executors. Tokens are compared by their 64-bit hashes.

1. Deduplicate lines with the same tokens in the same order, keeping the first occurrence.
2. Count tokens across the whole corpus and order each line's tokens by rarity.
3. Two similar lines must share one of their rarest few tokens, their *prefixes*. Join lines on
   *buckets* keyed by prefix token and length band, then apply the length and positional filters.
   A parity sketch, which gives a lower bound on the difference, rejects most remaining pairs.
4. Verify the candidate pairs on their full token sets and remove the later line of each match.

One earlier match is enough to remove a line. Lines in a hot bucket are therefore first compared
only with its leader and their predecessors, and lines removed that way are never paired with each
other. This makes the cost of a group of near-duplicates linear in its size rather than quadratic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from varloom.llm.bloom import bloom_prefilter, single_bit_mask
from varloom.llm.documents import doc_key, to_exact_fraction, unwrap_rows, wrap_rows
from varloom.llm.scratch import configured, written_result
from varloom.operators.hot_keys import HotKeys
from varloom.operators.partitioning import repartition_without_coalescing
from varloom.sources.workspace import materialize

HOT_BUCKET_THRESHOLD = 32
"""A bucket is hot if it is the last indexed bucket of at least this many lines."""

# Fit all rarity slots in the aggregate's fast hash map. Dictionary encoding does not help hashes.
_HASH_SPARK_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "parquet.enable.dictionary": "false",
}

_LINE_KEY_FIELDS = ("id", "variant", "number")
_COMPARISON_COLUMNS = (*_LINE_KEY_FIELDS, "size", "rest", "s0", "s1", "s2", "s3")


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 20
) -> DataFrame:
    """Remove every line that has a Jaccard similarity of `threshold` or more with an earlier one.

    Lines end at `\\n`. Each line is lowercased and split into distinct tokens on spaces, tabs and
    carriage returns. Lines are ordered by `doc_id`, then by position in the document, and an
    earlier line counts as a match even if it is itself removed. Tokens are counted in
    `2 ** rarity_bits` hash slots; more slots make the join cheaper on a large vocabulary and never
    change the result.

    Returns every row with its remaining `text`, `lines_kept` and `lines_removed`; existing columns
    with those names are replaced and all others pass through. Lines without tokens are kept but not
    counted, so null and empty texts are returned unchanged. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and text are treated as one document and get
    the same result. Texts and lines are never truncated. Empty input returns an empty DataFrame.
    """
    texts = docs.select(doc_key(), col("text").cast("string"))
    lines_to_keep = _kept_lines(texts, to_exact_fraction(threshold), rarity_bits)
    rows = wrap_rows(docs).join(lines_to_keep.hint("shuffle_hash"), "doc", "left")
    rows = rows.selectExpr(
        "row", "nvl(kept, array()) AS kept", r"split(nvl(row.text, ''), '\n') AS lines"
    )
    line_numbers = sequence(lit(0), F.size("lines") - 1)
    removed_numbers = F.filter(
        array_except(line_numbers, "kept"), lambda i: get("lines", i).rlike("[^ \t\r]")
    )
    remaining_lines = transform(
        array_except(line_numbers, "gone"), lambda i: get("lines", i)
    )
    return unwrap_rows(
        rows.withColumn("gone", removed_numbers),
        text=when(F.size("gone") > 0, array_join(remaining_lines, "\n")).otherwise(
            col("row.text")
        ),
        lines_kept=F.size("kept"),
        lines_removed=F.size("gone"),
    )


@written_result
def _kept_lines(texts: DataFrame, share: Fraction, rarity_bits: int) -> DataFrame:
    """Return, per `doc`, the numbers of the non-blank lines that match no earlier line."""
    with configured(texts.sparkSession, _HASH_SPARK_CONF):
        sets = materialize(
            _compute_line_signatures(_get_distinct_lines(texts), rarity_bits, share),
            "line-sets",
        )

    hot_lines = _crowds(sets, share)
    hot_duplicates = _verified(_likely_pairs(hot_lines, share), texts, share)
    removed_lines = materialize(hot_lines.join(hot_duplicates, "line"), "settled-lines")
    pairs = _pairs_among(sets.join(hot_duplicates, "line", "left_anti"), share)
    other_duplicates = _verified(
        pairs.union(_pairs_across(removed_lines, sets, share)), texts, share
    )

    # A removed line appears twice in this union, so the XOR clears its bit.
    bit_toggles = sets.select("line").union(
        hot_duplicates.union(other_duplicates).distinct()
    )
    bitmap_groups = repartition_without_coalescing(
        bit_toggles.select(_doc_key_from_line("line"), "line.number"), "doc"
    ).groupBy("doc", expr("number & -64 AS base"))
    line_numbers = "filter(sequence(base, base + len(bin(bits)) - 1), n -> getbit(bits, n - base) = 1)"
    return (
        bitmap_groups.agg(bit_xor(single_bit_mask(col("number"))).alias("bits"))
        .groupBy("doc")
        .agg(expr(f"flatten(collect_list({line_numbers})) AS kept"))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its `text` and a `line` key that sorts in corpus order."""
    numbered = texts.select(
        "doc", posexplode(split("text", "\n")).alias("number", "text")
    )
    return numbered.selectExpr("struct(doc.id, doc.variant, number) AS line", "text")


def _doc_key_from_line(line_col: str) -> Column:
    return struct(f"{line_col}.id", f"{line_col}.variant").alias("doc")


def _token_hashes() -> Column:
    """Hash the distinct tokens in a line's `text`, in order of first appearance."""
    # Splitting on a single literal character is much cheaper than splitting on a character class.
    tokens = r"split(replace(replace(lower(text), '\t', ' '), '\r', ' '), ' ')"
    hashes = f"array_distinct(transform({tokens}, piece -> xxhash64(piece)))"
    return expr(f"array_remove({hashes}, xxhash64('')) AS tokens")


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first `line` and the count (`copies`) of each distinct non-empty `tokens` list."""
    grouped = (
        _explode_lines(texts)
        .select("line", _token_hashes())
        .groupBy(xxhash64("tokens"), F.hash("tokens"))
    )
    first_line = F.min(struct("line", "tokens")).alias("first")
    distinct_lines = grouped.agg(first_line, count("*").alias("copies")).select(
        "first.*", "copies"
    )
    return distinct_lines.filter("size(tokens) > 0")


def _build_rarity_table(lines: DataFrame, rarity_bits: int) -> Column:
    """Build per-slot XOR masks that replace a hash's top byte with the log of the slot's count.

    The fixed-size table is a scalar subquery, so it is available to every task without a join. Its
    counts come from the same shuffle of the lines that it is then applied to.
    """
    tokens = lines.select("copies", explode("tokens").alias("token"))
    counts = tokens.groupBy(expr(f"token >>> {64 - rarity_bits}")).sum("copies")
    all_slots = lines.sparkSession.range(
        0, 1 << rarity_bits, numPartitions=1
    ).selectExpr("id", "1 AS n")
    counts = all_slots.union(counts).groupBy("id").agg(F.max("n").alias("count"))
    sorted_entries = (
        "sort_array(collect_list(shiftleft(id, 8) + floor(2 * log2(count))))"
    )
    mask = f"shiftleft(entry ^ shiftright(entry, {rarity_bits}), 56)"
    return counts.selectExpr(f"transform({sorted_entries}, entry -> {mask})").scalar()


def _compute_line_signatures(
    lines: DataFrame, rarity_bits: int, share: Fraction
) -> DataFrame:
    """Compute the token set `size`, `prefix` and parity words `p0` to `p3` for each `line`."""
    # A token's sort key is its hash with the log frequency as top byte, so rare tokens sort first.
    sort_keys = f"sort_array(transform(tokens, t -> nvl(t ^ rarity[int(t >>> {64 - rarity_bits})], 0L)))"
    prefix = F.slice(expr(sort_keys), 1, col("size") - _min_match_size(share) + 1)

    def compute_parity(mask: int) -> Column:
        """Toggle one bit for each token whose bits 6 and 7 include all the bits set in `mask`."""

        def toggle_bit(acc: Column, token: Column) -> Column:
            toggled = acc.bitwiseXOR(single_bit_mask(token))
            matches_mask = token.bitwiseAND(mask << 6) == mask << 6
            return when(matches_mask, toggled).otherwise(acc) if mask else toggled

        zero = lit(0).cast("long")
        return when(
            col("words") > mask, aggregate("tokens", zero, toggle_bit)
        ).otherwise(zero)

    return (
        lines.withColumn("size", F.size("tokens").cast("long"))
        .withColumn("words", _sketch_word_count(_length_band(col("size"))))
        .withColumns({f"p{mask}": compute_parity(mask) for mask in range(4)})
        .withColumn("rarity", _build_rarity_table(lines, rarity_bits))
        .select(
            "line", "copies", "size", prefix.alias("prefix"), "p0", "p1", "p2", "p3"
        )
    )


def _length_band(size: Column) -> Column:
    """Map `size` to a length band. Bands double in width: ..., 46-90, 91-181, 182-362, ..."""
    return floor(log2(size) + 0.5)


def _sketch_word_count(band: Column) -> Column:
    """Return how many 64-bit words a band needs to separate unrelated lines from similar ones."""
    return when(band <= 6, 1).when(band == 7, 2).otherwise(4)


def _min_match_size(share: Fraction) -> Column:
    return expr(f"(size * {share.numerator} - 1) DIV {share.denominator} + 1")


def _min_overlap(size_sum: str, share: Fraction) -> Column:
    """Return the minimum token overlap of two similar lines, given the sum of their sizes."""
    num, denom = share.numerator, share.denominator
    return expr(f"(({size_sum}) * {num} - 1) DIV {num + denom} + 1")


def _postings(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per `bucket` in which a line may match a line of equal or smaller size.

    `rest` is the number of tokens from the bucket's token onward. `s0` to `s3` hold the line's
    sketch: the parities of disjoint token classes, whose number depends on the bucket's band. A
    posting is `indexed` if it may also match a line of equal or greater size.
    """
    line_band = _length_band(col("size"))
    bands = sequence(_length_band(_min_match_size(share)), line_band)
    min_size = greatest(_min_match_size(share), ceil(F.pow(2, col("band") - 0.5)))
    prefix_length = col("size") - _min_overlap("size + smallest", share) + 1
    return (
        sets.withColumn("band", explode(bands))
        .withColumns({"words": _sketch_word_count(col("band")), "smallest": min_size})
        .withColumn("prefix", F.slice("prefix", 1, prefix_length))
        .withColumn(
            "own_overlap",
            when(col("band") == line_band, _min_overlap("2 * size", share)),
        )
        .selectExpr(
            "line.*",
            *("copies", "size", "band", "prefix", "own_overlap"),
            "CASE words WHEN 1 THEN p0 WHEN 2 THEN p0 ^ p1 ELSE p0 ^ p1 ^ p2 ^ p3 END AS s0",
            "CASE words WHEN 1 THEN 0 WHEN 2 THEN p1 ELSE p1 ^ p3 END AS s1",
            "IF(words = 4, p2 ^ p3, 0) AS s2",
            "IF(words = 4, p3, 0) AS s3",
        )
        .select("*", posexplode_outer("prefix").alias("position", "token"))
        .withColumn("rest", col("size") - col("position"))
        .withColumn("indexed", expr("(rest >= own_overlap) IS TRUE"))
        # Non-nullable columns make the join's inner loop much shorter.
        .fillna(0, _COMPARISON_COLUMNS)
        .select(
            F.hash("token", "band").alias("bucket"),
            "copies",
            "indexed",
            *_COMPARISON_COLUMNS,
        )
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in _COMPARISON_COLUMNS}
    )


def _filter_candidate_pairs(joined: DataFrame, share: Fraction) -> DataFrame:
    """Return the (`earlier`, `later`) pairs that pass the positional, length and sketch filters."""
    num, denom = share.numerator, share.denominator
    hamming_distance = " + ".join(
        f"bit_count(s{word} ^ other_s{word})" for word in range(4)
    )
    length_filter = (
        f"least(size, other_size) * {denom} >= greatest(size, other_size) * {num}"
    )
    position_filter = (
        f"least(rest, other_rest) * {num + denom} >= (size + other_size) * {num}"
    )
    sketch_filter = (
        f"({hamming_distance}) * {num + denom}L <= (size + other_size) * {denom - num}"
    )
    keys_differ = " OR ".join(f"{name} <> other_{name}" for name in _LINE_KEY_FIELDS)
    line_keys = _line_key(), _line_key("other_")
    return joined.filter(
        f"{position_filter} AND {length_filter} AND {sketch_filter} AND ({keys_differ})"
    ).select(least(*line_keys).alias("earlier"), greatest(*line_keys).alias("later"))


def _line_key(column_prefix: str = "") -> Column:
    return struct(*(col(column_prefix + name).alias(name) for name in _LINE_KEY_FIELDS))


@written_result
def _crowds(sets: DataFrame, share: Fraction) -> DataFrame:
    """Find the lines whose prefix contains the token of a hot bucket.

    Near-duplicates differ in their rarest tokens, but most share the same last indexed token.
    """
    last_indexed_token = get(
        "prefix", (col("size") - _min_overlap("2 * size", share)).cast("int")
    )
    counts = sets.groupBy(
        last_indexed_token.alias("token"), _length_band(col("size"))
    ).count()
    hot_tokens = counts.filter(col("count") >= HOT_BUCKET_THRESHOLD).select("token")
    members = bloom_prefilter(sets.withColumn("token", explode("prefix")), hot_tokens)
    return members.drop("token").dropDuplicates(["line"])


@written_result
def _likely_pairs(crowds: DataFrame, share: Fraction) -> DataFrame:
    return (
        _pair_with_predecessors(crowds, share)
        .union(_pair_with_leaders(crowds, share))
        .distinct()
    )


def _pair_with_predecessors(sets: DataFrame, share: Fraction) -> DataFrame:
    """Pair each line with its predecessor in each of its buckets, if the two may be similar."""
    postings = _postings(sets, share).filter("indexed")
    salted = HotKeys.of(postings, "bucket").salted(postings, by=_LINE_KEY_FIELDS)
    bucket_window = Window.partitionBy("bucket", "_salt").orderBy(*_LINE_KEY_FIELDS)
    pairs = salted.withColumns(
        {f"other_{name}": lag(name).over(bucket_window) for name in _COMPARISON_COLUMNS}
    )
    return _filter_candidate_pairs(pairs, share)


def _pair_with_leaders(sets: DataFrame, share: Fraction) -> DataFrame:
    """Pair each line with the most duplicated line (the likely original) in each of its buckets."""
    postings = _postings(sets, share).filter("indexed")
    leader = F.max(struct("copies", *_COMPARISON_COLUMNS)).alias("leader")
    leaders = postings.filter("copies > 1").groupBy("bucket").agg(leader)
    leader_postings = _with_other_prefix(
        leaders.select("bucket", "leader.*").drop("copies")
    )
    return _filter_candidate_pairs(
        HotKeys.of(postings, "bucket").join(
            postings, leader_postings, by=_LINE_KEY_FIELDS
        ),
        share,
    )


@written_result
def _pairs_among(sets: DataFrame, share: Fraction) -> DataFrame:
    """Self-join the postings on bucket to find all pairs of lines that may be similar."""
    postings = repartition_without_coalescing(_postings(sets, share), "bucket")
    # A plain filter would be pushed below the shuffle, preventing exchange reuse across the join.
    once_if_indexed = explode(when(col("indexed"), array(lit(True))))
    index = _with_other_prefix(postings.withColumn("once", once_if_indexed))
    joined = postings.join(index.drop("indexed").hint("merge"), "bucket")
    longer_first = joined.filter("size > other_size OR size = other_size AND indexed")
    return _filter_candidate_pairs(longer_first, share).distinct()


@written_result
def _pairs_across(settled: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Find all candidate pairs of an already removed line and a later, unresolved line."""
    removed = _postings(settled, share)
    prefiltered = bloom_prefilter(_postings(sets, share), removed.select("bucket"))
    unresolved = _with_other_prefix(
        prefiltered.join(settled.select("line.*"), list(_LINE_KEY_FIELDS), "left_anti")
    )
    joined = HotKeys.of(removed, "bucket").join(
        removed, unresolved, by=_LINE_KEY_FIELDS
    )
    return _filter_candidate_pairs(joined.filter("id <= other_id"), share).distinct()


@written_result
def _verified(pairs: DataFrame, texts: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct later lines, as `line`, of pairs whose token sets meet the threshold."""
    line_keys = pairs.select(explode(array("earlier", "later")).alias("line"))
    lines = bloom_prefilter(
        _explode_lines(
            bloom_prefilter(texts, line_keys.select(_doc_key_from_line("line")))
        ),
        line_keys,
    )
    token_sets = materialize(lines.select("line", _token_hashes()), "paired-lines")
    with_later = pairs.join(token_sets.toDF("later", "a"), "later")
    pair_tokens = HotKeys.of(pairs, "earlier").join(
        with_later, token_sets.toDF("earlier", "b"), by=["later"]
    )
    similar_pairs = pair_tokens.filter(
        f"size(array_intersect(a, b)) * {share.numerator + share.denominator}L"
        f" >= (size(a) + size(b)) * {share.numerator}L"
    )
    return similar_pairs.selectExpr("later AS line").distinct()
