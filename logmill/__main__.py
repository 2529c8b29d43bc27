"""CLI entry point for ``python -m logmill`` and ``spark-submit``."""

from logmill.cli import main

if __name__ == "__main__":
    main()
