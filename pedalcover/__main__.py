"""Entry point for `python -m pedalcover` and `spark-submit pedalcover/__main__.py`."""

from pedalcover.cli import main

if __name__ == "__main__":
    main()
