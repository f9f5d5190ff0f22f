"""Run a corpus report from the command line: `python -m larkspur.llm REPORT DATA_DIR --output FOLDER`."""

from larkspur.__main__ import collect_jobs, main
from larkspur.llm import queries

if __name__ == "__main__":
    main(jobs=collect_jobs([queries]))
