"""Entry point for the corpus CLI: ``python -m tillworks.llm``."""

from tillworks.llm.cli import main

if __name__ == "__main__":
    main()
