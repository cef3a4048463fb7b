"""Entry point for `python -m sitemill` and for `spark-submit`."""

from sitemill.cli import main

if __name__ == "__main__":
    main()
