"""CLI entry point for the corpus operators: `python -m tillwise.llm list`."""

from tillwise.cli import main
from tillwise.llm import queries

if __name__ == "__main__":
    main(sections={"Training corpora": (queries,)})
