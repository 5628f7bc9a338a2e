from tidegate.cli import main
from tidegate.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(
        main(
            None,
            JOBS,
            "tidegate.llm",
            "Preparing documents for training a language model.",
        )
    )
