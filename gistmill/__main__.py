"""The entry point for ``python -m gistmill`` and for ``spark-submit``."""

from gistmill.cli import main

if __name__ == "__main__":
    main()
