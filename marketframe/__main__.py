"""CLI entry point for `python -m marketframe` and spark-submit."""

from marketframe.cli import main

if __name__ == "__main__":
    main()
