"""Entry point for ``python -m tillhouse`` and ``spark-submit``."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
