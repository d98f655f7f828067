"""Entry point for running the corpus CLI with ``python -m keywarden.llm`` or ``spark-submit``."""

from keywarden.llm.cli import main

if __name__ == "__main__":
    main()
