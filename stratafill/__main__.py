"""Entry point for ``python -m stratafill``."""

from stratafill.cli import main

if __name__ == "__main__":
    main()
