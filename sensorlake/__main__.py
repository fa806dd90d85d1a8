"""CLI entry point for `python -m sensorlake` and `spark-submit`."""

from sensorlake.cli import main

if __name__ == "__main__":
    main()
