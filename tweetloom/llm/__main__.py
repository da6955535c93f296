"""Entry point for `python -m tweetloom.llm` and `spark-submit`."""

import sys

from tweetloom.llm.commands import main

sys.exit(main())
