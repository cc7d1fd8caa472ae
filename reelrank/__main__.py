"""Entry point for ``python -m reelrank``."""

import sys

from reelrank.cli import main

sys.exit(main())
