"""CLI entry point. Run `python -m feetrace`, or pass this file to spark-submit."""

from feetrace.cli import main

if __name__ == "__main__":
    main()
