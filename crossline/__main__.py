"""Entry point for ``python -m crossline`` and for ``spark-submit``."""

from crossline.cli import main

if __name__ == "__main__":
    main()
