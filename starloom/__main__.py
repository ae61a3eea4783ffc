"""CLI entry point for `python -m starloom` and `spark-submit`."""

import sys

from starloom.cli import main

sys.exit(main())
