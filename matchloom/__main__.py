"""Entry point for `python -m matchloom` and spark-submit."""

from matchloom.cli import main

if __name__ == "__main__":
    main()
