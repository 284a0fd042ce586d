"""Entry point for ``python -m martwork`` and ``spark-submit``."""

from martwork.cli import main

main()
