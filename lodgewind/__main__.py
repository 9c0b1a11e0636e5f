"""CLI entry point for `python -m lodgewind` and `spark-submit`."""

from lodgewind.cli import main

if __name__ == "__main__":
    main()
