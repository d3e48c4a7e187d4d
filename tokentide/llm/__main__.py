"""Entry point for ``python -m tokentide.llm``."""

from tokentide.llm.cli import main

if __name__ == "__main__":
    main()
