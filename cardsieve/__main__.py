"""CLI entry point for ``python -m cardsieve`` and ``spark-submit``."""

from cardsieve.cli import main

raise SystemExit(main())
