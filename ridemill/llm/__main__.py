"""``python -m ridemill.llm JOB --source FOLDER --output FOLDER``."""

from ridemill.llm.cli import main
from ridemill.llm.queries import QUERIES

if __name__ == "__main__":
    main(QUERIES)
