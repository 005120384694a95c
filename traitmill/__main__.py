"""Entry point for `python -m traitmill`."""

from traitmill.cli import main

if __name__ == "__main__":
    main()
