import sys

from guarded_lake.cli.main import main

sys.exit(main())
