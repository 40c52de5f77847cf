"""Gene record storage, normalized into two tables.

    <location>/records    one row per sample and gene key, with `gene`, `ensg` and `snv_count`
    <location>/effects    each record's effect rows, numbered from 1 in `snv_no`

Row size is independent of the number of effects per gene. Rows in both tables include the
`import_id` of the append that wrote them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from varloom.operators import gene_records
from varloom.sources.collections import append_collection, read_collection

_KEY_COLUMNS = ("import_id", *gene_records.RECORD_KEY)


class GeneCollection:
    """Gene records in any format. `{table}` in connector `options` expands to the table name."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        format: str = "parquet",
        **options: str,
    ):
        self._spark = spark
        self._location = location.rstrip("/")
        self._format = format
        self._options = options

    def append(self, effects: DataFrame) -> None:
        """Append the effect rows and one record per sample and gene key, keeping existing data.

        An existing `snv_no` column is preserved. Records are written last, so an interrupted
        append leaves orphaned effect rows that no record references.
        """
        import_id = uuid.uuid4().hex
        if "snv_no" not in effects.columns:
            effects = gene_records.number_effects(effects)
        batch_df = effects.withColumn("import_id", lit(import_id))
        append_collection(batch_df, **self._address("effects"))
        written_df = self.effects(batch_df.schema).filter(col("import_id") == import_id)
        append_collection(
            gene_records.summarize_records(written_df, _KEY_COLUMNS),
            **self._address("records"),
        )

    def records(self) -> DataFrame:
        """Read the gene records without their effect rows."""
        return read_collection(self._spark, **self._address("records"))

    def effects(self, schema: StructType | None = None) -> DataFrame:
        """Read the numbered effect rows."""
        return read_collection(self._spark, schema=schema, **self._address("effects"))

    def whole_records(
        self,
        sample_id: str | None = None,
        gene_keys: Sequence[str] | None = None,
        **collect_exprs: str,
    ) -> DataFrame:
        """Return records with a concatenated `effect` and an ordered `snvs` array of effect rows.

        Pass keyword arguments such as `positions="snv.pos"` to collect narrower arrays instead of `snvs`.
        """
        predicate = lit(True) if sample_id is None else col("sample_id") == sample_id
        if gene_keys is not None:
            predicate &= col("gene_key").isin(list(gene_keys))
        effects = self.effects().filter(predicate)
        collect_exprs = collect_exprs or {
            "snvs": f"struct({', '.join(effects.drop(*_KEY_COLUMNS).columns)})"
        }
        aggregated_df = gene_records.collect_effects(
            effects, _KEY_COLUMNS, ["snv_no"], **collect_exprs
        )
        return self.records().filter(predicate).join(aggregated_df, list(_KEY_COLUMNS))

    def _address(self, table: str) -> dict[str, str]:
        options = {
            key: value.replace("{table}", table) for key, value in self._options.items()
        }
        return {
            "location": f"{self._location}/{table}",
            "format": self._format,
            **options,
        }
