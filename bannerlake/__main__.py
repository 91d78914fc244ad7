"""Entry point for `python -m bannerlake`."""

from bannerlake.cli import main

raise SystemExit(main())
