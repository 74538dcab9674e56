"""Entry point for ``python -m addonkeys`` and for ``spark-submit``."""

import sys

from addonkeys.cli import main

sys.exit(main())
