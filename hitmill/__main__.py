"""CLI entry point for ``python -m hitmill`` and ``spark-submit hitmill/__main__.py``."""

from hitmill.cli import main

if __name__ == "__main__":
    main()
