"""Entry point for ``python -m haulsight`` and ``spark-submit``."""

from haulsight.cli import main

if __name__ == "__main__":
    main()
