"""Entry point for `python -m callveil`."""

from callveil.cli import main

if __name__ == "__main__":
    main()
