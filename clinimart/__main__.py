"""Entry point for ``python -m clinimart`` and for ``spark-submit``."""

import sys

from clinimart.cli import main

sys.exit(main())
