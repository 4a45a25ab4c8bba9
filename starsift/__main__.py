"""The entry point for ``python -m starsift`` and for ``spark-submit``."""

from starsift.cli import main

raise SystemExit(main())
