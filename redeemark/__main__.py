"""Entry point for ``python -m redeemark`` and ``spark-submit``."""

from redeemark.cli import main

if __name__ == "__main__":
    main()
