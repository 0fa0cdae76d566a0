"""Run a job with `python -m skyledger`, or by passing this file to `spark-submit`."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
