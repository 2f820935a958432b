"""Entry point for ``python -m tallyvault`` and ``spark-submit``."""

from tallyvault.cli import main

if __name__ == "__main__":
    main()
