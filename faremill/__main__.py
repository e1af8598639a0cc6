"""CLI entry point: run ``python -m faremill``, or pass this file to ``spark-submit``."""

from faremill.cli import main

if __name__ == "__main__":
    main()
