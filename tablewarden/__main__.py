"""Entry point for ``python -m tablewarden`` and for ``spark-submit``."""

from tablewarden.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
