"""Entry point for ``python -m flagfall.llm`` and spark-submit."""

from flagfall.llm.cli import main

if __name__ == "__main__":
    main()
