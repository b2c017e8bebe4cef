"""Entry point for ``python -m rowlog`` and ``spark-submit``."""

from rowlog.cli import main

if __name__ == "__main__":
    main()
