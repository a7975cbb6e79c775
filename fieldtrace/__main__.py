"""Entry point: run `python -m fieldtrace`, or pass this file to `spark-submit`."""

import logging

from fieldtrace.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldtrace").setLevel(logging.INFO)
    main()
