"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns. Null and empty texts pass all filters, null ids are retained like any other id, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from varloom.llm.decontamination import drop_contaminated
from varloom.llm.documents import unwrap_rows
from varloom.llm.jaccard_join import drop_near_duplicates
from varloom.llm.line_dedup import dedup_lines
from varloom.llm.packing import pack_documents
from varloom.llm.queries import piece_report_columns, train_severity_model
from varloom.llm.scratch import run_in_stages
from varloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labels in `sf_dir` and drop documents with toxicity probability > 0.5."""
    scored_df = train_severity_model(spark, sf_dir).grade(
        docs.select("text", struct("*").alias("row"))
    )
    return unwrap_rows(scored_df.filter("NOT is_toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that contain only such lines.

    `n_chars` is recomputed for documents whose text changes.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    n_chars = expr("IF(lines_removed > 0, length(text), row.n_chars)")
    retained_df = deduped_df.filter("lines_kept > 0 OR lines_removed = 0")
    return unwrap_rows(retained_df, text=col("text"), n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near-duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token `ids`."""
    return pack_documents(docs).select(*piece_report_columns(), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the results between stages."""
    return run_in_stages(
        read_table(spark, sf_dir, "documents"),
        [lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES],
    )
