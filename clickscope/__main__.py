import sys

from clickscope.cli import main

sys.exit(main())
