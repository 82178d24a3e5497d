"""Entry point for ``python -m zonelevy`` and for ``spark-submit``."""

from zonelevy.cli import main

if __name__ == "__main__":
    main()
