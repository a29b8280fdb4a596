"""Entry point for ``python -m duebook`` and ``spark-submit``."""

from duebook.cli import main

if __name__ == "__main__":
    main()
