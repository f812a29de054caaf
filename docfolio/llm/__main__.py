"""Run a report on a corpus directory: ``python -m docfolio.llm REPORT FOLDER OUTPUT``."""

import argparse
import inspect

from docfolio.llm import reports
from docfolio.session import session_builder


def main() -> None:
    functions = inspect.getmembers(reports, inspect.isfunction)
    choices = {
        name: fn
        for name, fn in functions
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m docfolio.llm", description=reports.__doc__.splitlines()[0]
    )
    parser.add_argument("report", choices=choices)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    options = parser.parse_args()
    spark = session_builder(f"docfolio {options.report}").getOrCreate()
    choices[options.report](spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
