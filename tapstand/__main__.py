"""Entry point for ``python -m tapstand`` and ``spark-submit``."""

from tapstand.cli import main

if __name__ == "__main__":
    main()
