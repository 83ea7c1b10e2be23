"""Run a corpus job from the command line: `python -m foldsmith.llm <job> <data_dir> [options]`."""

from foldsmith.__main__ import get_module_jobs, main
from foldsmith.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
