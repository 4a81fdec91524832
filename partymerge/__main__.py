"""``python -m partymerge``: run a job on a folder of tables."""

import sys

from partymerge.cli import main

sys.exit(main())
