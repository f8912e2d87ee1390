"""CLI entry point. Run ``python -m paytally`` or pass this file to spark-submit."""

from paytally.cli import main

raise SystemExit(main())
