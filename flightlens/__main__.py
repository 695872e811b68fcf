"""CLI entry point for ``python -m flightlens`` and ``spark-submit``."""

from flightlens.cli import main

if __name__ == "__main__":
    main()
