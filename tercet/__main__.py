"""Command-line entry point."""

from tercet.cli import main

if __name__ == "__main__":
    main()
