import sys

from mapflow.cli import main

sys.exit(main())
