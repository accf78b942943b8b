"""Entry point for ``python -m cdcmart``."""

import sys

from cdcmart.cli import main

sys.exit(main())
