"""CLI entry point for ``python -m quillprint`` and ``spark-submit``."""

from quillprint.cli import main

if __name__ == "__main__":
    main()
