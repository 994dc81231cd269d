"""CLI entry point for ``python -m zoneflow`` and ``spark-submit``."""

from zoneflow.cli import main

if __name__ == "__main__":
    main()
