"""CLI entry point for ``python -m rewardlens`` and ``spark-submit``."""

from rewardlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
