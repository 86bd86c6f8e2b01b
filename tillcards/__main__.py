"""CLI entry point. Run `python -m tillcards` or pass this file to `spark-submit`."""

from tillcards.cli import main

if __name__ == "__main__":
    main()
