"""Entry point for ``python -m corater`` and for ``spark-submit``."""

from corater.cli import main

if __name__ == "__main__":
    main()
