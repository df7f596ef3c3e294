"""Entry point for ``python -m payatlas`` and ``spark-submit``."""

from payatlas.cli import main

if __name__ == "__main__":
    main()
