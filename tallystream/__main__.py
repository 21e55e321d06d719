import sys

from tallystream.cli import main

sys.exit(main())
