"""Entry point for ``python -m tillbook.llm``."""

from tillbook.llm.cli import main

if __name__ == "__main__":
    main()
