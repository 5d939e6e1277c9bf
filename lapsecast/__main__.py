import sys

from lapsecast.cli import main

sys.exit(main())
