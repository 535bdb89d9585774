import sys

from sheetdock.cli import main

sys.exit(main())
