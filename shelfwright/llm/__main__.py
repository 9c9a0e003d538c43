"""Command-line entry point: ``python -m shelfwright.llm JOB DATA_DIR [options]``."""

from shelfwright.cli import main
from shelfwright.llm import jobs

if __name__ == "__main__":
    main(offered={job.__name__: job for job in jobs.FOLDER_JOBS})
