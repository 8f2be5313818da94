"""Entry point for ``python -m spokework`` and ``spark-submit``."""

from spokework.cli import main

if __name__ == "__main__":
    main()
