"""Entry point for running the CLI with ``python -m decoytrail`` or ``spark-submit``."""

from decoytrail.cli import main

if __name__ == "__main__":
    main()
