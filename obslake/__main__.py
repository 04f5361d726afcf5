"""Entry point for ``python -m obslake`` and ``spark-submit``."""

from obslake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
