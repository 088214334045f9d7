"""Entry point for `python -m wardtally` and `spark-submit`."""

from wardtally.cli import main

if __name__ == "__main__":
    main()
