"""Run the command line: ``python -m triplake run ...``."""

import sys

from triplake.cli import main

sys.exit(main())
