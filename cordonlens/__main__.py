import sys

from cordonlens.cli import main

sys.exit(main())
