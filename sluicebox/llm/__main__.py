"""Run a corpus job from the command line: ``python -m sluicebox.llm jobs.near_duplicates DATA --output OUT``."""

from sluicebox.cli import main
from sluicebox.llm import jobs

main(modules=[jobs])
