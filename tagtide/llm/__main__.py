from tagtide.cli import find_jobs, main
from tagtide.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs(jobs))
