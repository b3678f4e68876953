"""CLI entry point for `python -m stakebook` and spark-submit."""

from stakebook.cli import main

if __name__ == "__main__":
    main()
