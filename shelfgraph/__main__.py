"""Entry point for ``python -m shelfgraph``; can also be passed to ``spark-submit``."""

from shelfgraph.cli import main

main()
