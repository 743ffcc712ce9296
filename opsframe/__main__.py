"""Entry point for `python -m opsframe` and `spark-submit`."""

from opsframe.cli import main

if __name__ == "__main__":
    main()
