"""Run a job with ``python -m fairband``, or submit this file with ``spark-submit``."""

from fairband.cli import main

if __name__ == "__main__":
    main()
