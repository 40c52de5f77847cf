"""Test that operator code is shipped with the job, so executors don't need the package installed."""

import subprocess
import sys
from pathlib import Path

import varloom

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from varloom.llm import queries
from varloom.session import build_session

spark = build_session(master="local[2]", settings={"spark.sql.shuffle.partitions": "2"})
for query in (queries.packing, queries.secret_scan, queries.toxicity, queries.html_extraction):
    assert query(spark, sys.argv[2]).collect()
"""


def test_ships_models_and_vocabularies_to_executors_without_package(data_dir, tmp_path):
    paths = Path(varloom.__file__).parents[1], data_dir / "sf0.001"
    subprocess.run(
        [sys.executable, "-c", SCRIPT, *paths], cwd=tmp_path, check=True, timeout=300
    )
