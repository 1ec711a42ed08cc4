"""CLI entry point for ``python -m fleetsite`` and ``spark-submit fleetsite/__main__.py``."""

from fleetsite.cli import main

if __name__ == "__main__":
    main()
