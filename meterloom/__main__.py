import sys

from meterloom.cli import main

sys.exit(main())
