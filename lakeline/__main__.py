import sys

from lakeline.cli import main

sys.exit(main())
