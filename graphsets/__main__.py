"""Entry point for `python -m graphsets`."""

from graphsets.cli import main

if __name__ == "__main__":
    main()
