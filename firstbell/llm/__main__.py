from firstbell.cli import main
from firstbell.llm import jobs
from firstbell.plans.catalog import get_module_jobs

main(jobs=get_module_jobs(jobs))
