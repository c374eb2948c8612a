"""``python -m hazeline NAME BASE_DIR`` runs one named job and shows its rows."""

import sys

from hazeline.queries import main

raise SystemExit(main(["hazeline", *sys.argv[1:]]))
