"""Entry point for `python -m roadair` and `spark-submit`."""

import sys

from roadair.cli import main

sys.exit(main())
