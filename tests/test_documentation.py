"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from tests.building import write_files
from tests.toy_files import TOY_SAMPLE, TOY_VCF
from varloom.plans.catalog import get_named_queries

ROOT = Path(__file__).parents[1]


def test_every_named_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", query_docs, re.MULTILINE) == list(
        get_named_queries()
    )


def test_readme_example_runs(spark, tmp_path, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    write_files(tmp_path / "vcfs", {"toy.vcf": TOY_VCF})
    exec(re.sub(r'"(\w+)/"', lambda match: repr(str(tmp_path / match[1])), example), {})
    stdout = capsys.readouterr().out
    assert stdout.count(TOY_SAMPLE) == 3
    assert "BETA.1|MODIFIER" in stdout
