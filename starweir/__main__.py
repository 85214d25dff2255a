import sys

from starweir.cli import main

sys.exit(main())
