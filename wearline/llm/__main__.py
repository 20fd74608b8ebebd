"""Run a corpus job from the command line: `python -m wearline.llm --help` lists the available jobs."""

from wearline.cli import discover_jobs, main
from wearline.llm import jobs, warc

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs, warc]))
