"""Entry point for `python -m wardstar` and for spark-submit."""

from wardstar.cli import main

if __name__ == "__main__":
    main()
