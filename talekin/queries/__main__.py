"""List the ready-made queries, or run one over an export."""

import argparse
import importlib
import inspect
import pkgutil
import textwrap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from talekin import queries
from talekin.runtime import build_session


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the package's public functions with the signature `(spark, folder)`, keyed by name."""
    modules = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if not info.name.startswith("_")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(
            importlib.import_module(f"{queries.__name__}.{module}")
        ).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = find_queries()
    parser = argparse.ArgumentParser(
        prog="python -m talekin.queries", description=__doc__
    )
    parser.add_argument(
        "name",
        nargs="?",
        choices=queries_by_name,
        metavar="NAME",
        help="without it, all queries are described",
    )
    parser.add_argument(
        "folder", nargs="?", help="the export; without it, the query is only described"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else the first rows are shown",
    )
    args = parser.parse_args(argv)
    if not args.folder:
        for name in [args.name] if args.name else queries_by_name:
            print(
                f"{name}\n{textwrap.indent(inspect.getdoc(queries_by_name[name]), '    ')}\n"
            )
        return
    result = queries_by_name[args.name](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
