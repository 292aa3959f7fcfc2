"""Entry point for ``python -m stockrisk`` and ``spark-submit``."""

from stockrisk.cli import main

if __name__ == "__main__":
    main()
