"""Entry point for ``python -m parcelstar`` and ``spark-submit``."""

from parcelstar.cli import main

if __name__ == "__main__":
    main()
