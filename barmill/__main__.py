"""CLI entry point for ``python -m barmill`` and ``spark-submit``."""

from barmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
