"""CLI entry point. Run with `python -m tillwise`, or pass this file to spark-submit."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
