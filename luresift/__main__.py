"""Entry point for ``python -m luresift``."""

from luresift.cli import main

raise SystemExit(main())
