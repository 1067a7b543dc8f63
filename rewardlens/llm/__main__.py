"""Run one corpus operator on a Parquet table: ``python -m rewardlens.llm --help``."""

from rewardlens.llm.cli import main

main()
