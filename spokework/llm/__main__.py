"""CLI entry point: ``python -m spokework.llm`` exposes the training-data jobs as subcommands."""

from collections.abc import Sequence

from spokework import cli
from spokework.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the jobs in ``queries``."""
    cli.run("spokework.llm", cli.get_module_jobs(queries).values(), argv)


if __name__ == "__main__":
    main()
