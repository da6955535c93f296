"""Entry point for `python -m tweetloom` and `spark-submit`."""

import sys

from tweetloom.cli import main

sys.exit(main())
