import sys

from duetlens.cli import main

sys.exit(main())
