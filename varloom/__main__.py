"""Entry point for `python -m varloom` and `spark-submit`."""

from varloom.cli import main

main()
