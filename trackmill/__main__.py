"""CLI entry point for `python -m trackmill` and `spark-submit trackmill/__main__.py`."""

from trackmill.cli import main

if __name__ == "__main__":
    main()
