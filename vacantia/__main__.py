"""Entry point for ``python -m vacantia`` and ``spark-submit``."""

import sys

from vacantia.cli import main

sys.exit(main())
