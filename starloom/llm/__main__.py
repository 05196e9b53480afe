"""Run a corpus job from the command line: ``python -m starloom.llm JOB --help`` shows its options."""

from starloom.__main__ import main
from starloom.jobs import get_module_jobs
from starloom.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
