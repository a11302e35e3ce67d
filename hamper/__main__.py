import sys

from hamper.cli import main

sys.exit(main())
