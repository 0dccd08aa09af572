"""Entry point for ``python -m vouchline`` and ``spark-submit``."""

from vouchline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
