"""The command line: one command per job that a scheduler or an operator starts."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardmart.jobs import build, extracts, layout, repair, views
from wardmart.jobs.merge import MergeMode, capture_export, merge_changes
from wardmart.operators.bags import union_tables
from wardmart.plans import privacy
from wardmart.plans.repair import drift_report
from wardmart.policy import Policy
from wardmart.session import get_session
from wardmart.sources.landing import FILE_NAME_PATTERNS, list_files
from wardmart.sources.schemas import FACTS
from wardmart.streaming.batches import await_all
from wardmart.streaming.ingest import deliver, start_ingest
from wardmart.streaming.refresh import start_refresh, stream_change_log
from wardmart.streaming.running_kpis import INCREMENTAL_KPIS
from wardmart.warehouse import Warehouse

_FACTS = {fact.table: fact for fact in FACTS}

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its report if it has one."""
    args = _build_parser().parse_args(argv)
    report = args.run(Warehouse.open(get_session(args.master), args.warehouse), args)
    if report is not None:
        report.show(args.rows, truncate=False)


def _list(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the landed files."""
    return list_files(
        warehouse.spark, args.landing, _resolve_file_patterns(args)
    ).orderBy("feed", "file_name")


def _build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the whole warehouse from the landed files, replacing its tables."""
    policy = Policy(
        **{choice.name: getattr(args, choice.name) for choice in fields(Policy)}
    )
    spark, output = warehouse.spark, warehouse.root
    built = build.full_build(
        spark, args.landing, output, policy, _resolve_file_patterns(args)
    )
    return build.build_reconciliation_report(built).orderBy("relation_name")


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append newly landed files to the staging tables."""
    await_all(
        [
            start_ingest(
                warehouse,
                args.landing,
                args.every,
                file_names=_resolve_file_patterns(args),
            )
        ]
    )


def _deliver(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Take newly landed files all the way into the star schema, keeping its keys."""
    report = deliver(warehouse, args.landing, args.mode, _resolve_file_patterns(args))
    return report.orderBy("feed", "file_name")


def _capture(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Log how a full export of the appointments differs from the last, for the refresh to apply."""
    return capture_export(warehouse, args.export).groupBy("action").count()


def _repair(warehouse: Warehouse, _args: Namespace) -> DataFrame:
    """Give orphaned bills and appointments the keys of patients and doctors who have arrived."""
    reports = repair.repair_appointment_keys(warehouse), repair.repair_patient_keys(
        warehouse
    )
    return union_tables(
        report.groupBy(lit(fact.table).alias("fact_name"), "repaired").count()
        for fact, report in zip(FACTS, reports, strict=True)
    )


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge one batch of changes into a fact."""
    merge_changes(
        warehouse, _FACTS[args.fact], _read_changes(warehouse, args), args.mode
    )


def _drift(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the rows of a fact that its changes have deleted or moved to someone else."""
    return drift_report(
        _FACTS[args.fact], warehouse.read, _read_changes(warehouse, args)
    )


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Keep both facts and their running KPIs current from the change logs."""
    refreshes = []
    for fact in FACTS:
        changes = stream_change_log(warehouse, fact, getattr(args, fact.change_log))
        kpi = INCREMENTAL_KPIS[fact]
        refreshes.append(
            start_refresh(warehouse, fact, changes, args.every, kpi, args.resolve)
        )
    await_all(refreshes)


def _cluster(warehouse: Warehouse, _args: Namespace) -> None:
    """Lay both facts out by date, folding in their patches."""
    layout.cluster_facts(warehouse)


def _compact(warehouse: Warehouse, _args: Namespace) -> None:
    """Fold the patches of all tables in, keeping their layout."""
    layout.compact_tables(warehouse)


def _extracts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish one folder of datasets per role."""
    published = extracts.publish_extracts(warehouse, args.output)
    return extracts.build_pii_exposure_report(published).orderBy("role_name", "dataset")


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL over the datasets of a role."""
    views.publish_views(
        extracts.get_datasets_for_role(args.role, build.get_relations(warehouse))
    )
    return warehouse.spark.sql(args.statement)


def _read_changes(warehouse: Warehouse, args: Namespace) -> DataFrame:
    schema = _FACTS[args.fact].change_schema(warehouse.policy.amount_scale)
    return warehouse.spark.read.schema(schema).parquet(
        args.changes, recursiveFileLookup=True
    )


def _resolve_file_patterns(args: Namespace) -> dict[str, str]:
    return FILE_NAME_PATTERNS | dict(args.files)


def _feed_and_pattern(option: str) -> tuple[str, str]:
    feed, _, pattern = option.partition("=")
    if feed not in FILE_NAME_PATTERNS or not pattern:
        raise ArgumentTypeError(
            f"expected FEED=REGEX, with FEED among {', '.join(FILE_NAME_PATTERNS)}"
        )
    return feed, pattern


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardmart", description="A hospital data warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows of a report to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    mode = {"type": MergeMode, "choices": list(MergeMode), "default": MergeMode.UPSERT}
    options = {
        "--landing": {"required": True, "help": "folder of CSV files, flat or by feed"},
        "--files": {
            "type": _feed_and_pattern,
            "action": "append",
            "default": [],
            "metavar": "FEED=REGEX",
            "help": "the names of a feed's files in a flat landing folder",
        },
        "--export": {
            "required": True,
            "help": "folder with the CSV files of one full export",
        },
        "--output": {"required": True, "help": "folder to publish to"},
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--mode": {
            **mode,
            "help": "also look up foreign keys (resolve) and delete (mirror)",
        },
        "--fact": {"required": True, "choices": list(_FACTS)},
        "--changes": {"required": True, "help": "Parquet file or folder of changes"},
        "--appointment-changes": {
            "help": "folder to follow in place of the warehouse's log"
        },
        "--billing-changes": {
            "help": "folder to follow in place of the warehouse's log"
        },
        "--resolve": {
            "action": "store_true",
            "help": "look up the foreign keys of added rows",
        },
        "--role": {"choices": privacy.ROLES, "default": privacy.ANALYST},
        "statement": {"help": "a query that names datasets as tables"},
        "--amount-scale": {
            "type": int,
            "default": 0,
            "help": "decimal places of amounts",
        },
        "--exclude-quarantined": {
            "action": "store_true",
            "help": "keep failing rows out",
        },
        "--one-row-per-doctor": {
            "action": "store_true",
            "help": "merge a doctor's spellings",
        },
        "--count-once": {
            "action": "store_true",
            "help": "count bills and visits once in KPIs",
        },
    }

    def add(run: Command, *names: str) -> None:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for name in names:
            command.add_argument(name, **options[name])

    policy = (f"--{choice.name.replace('_', '-')}" for choice in fields(Policy))
    add(_list, "--landing", "--files")
    add(_build, "--landing", "--files", *policy)
    add(_ingest, "--landing", "--files", "--every")
    add(_deliver, "--landing", "--files", "--mode")
    add(_capture, "--export")
    add(_repair)
    add(_merge, "--fact", "--changes", "--mode")
    add(_drift, "--fact", "--changes")
    add(_refresh, "--appointment-changes", "--billing-changes", "--every", "--resolve")
    add(_cluster)
    add(_compact)
    add(_extracts, "--output")
    add(_sql, "statement", "--role")
    return parser
