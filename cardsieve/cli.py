"""The command line. A command exits with 0 on success and with 1 when the data fails a check."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsieve.investigation import queries as investigation_queries
from cardsieve.learning import queries as learning_queries
from cardsieve.learning import scorecard
from cardsieve.plans import (
    dictionary,
    incremental,
    ingest,
    labels,
    migration,
    models,
    refresh,
)
from cardsieve.plans import queries as plan_queries
from cardsieve.quality import queries as quality_queries
from cardsieve.quality import suites
from cardsieve.quality.checks import CheckReport, ChecksFailed
from cardsieve.quality.preload import ExtractRefused
from cardsieve.relations import RAW
from cardsieve.reports import queries as report_queries
from cardsieve.session import session_builder
from cardsieve.sources.database import RAW_TABLE, Database
from cardsieve.sources.landing import Landing
from cardsieve.sources.tables import read_table, stream_table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import ingest as stream_ingest
from cardsieve.streaming import marts, monitors, verdicts
from cardsieve.streaming import queries as stream_queries

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    plan_queries,
    quality_queries,
    report_queries,
    investigation_queries,
    learning_queries,
    stream_queries,
)

_EXPECTED_ERRORS = (
    ExtractRefused,
    ChecksFailed,
    refresh.RefreshSuperseded,
    migration.MigrationFailed,
)

_STREAMING_JOBS = {
    "ingest-feed": stream_ingest.ingest_feed,
    "facts": marts.maintain_facts,
    "report": marts.maintain_report,
    "model-scores": marts.score_with_model,
    "alerts": monitors.alert_on_fraud_rate,
    "quality": monitors.monitor_quality,
    "late-rows": monitors.close_hours,
    "bursts": monitors.track_bursts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as failure:
        log.error("%s", failure)
        return 1
    except refresh.RefreshStopped as stop:
        log.info("%s", stop)
    return 0


def _ingest(options: argparse.Namespace) -> None:
    """Check a CSV extract and replace the raw table with it."""
    print(
        ingest.ingest(
            _open_warehouse(options), options.input, options.table, options.loaded_at
        )
    )


def _check_raw(options: argparse.Namespace) -> None:
    """Run the raw checks on the loaded table."""
    _report_check_results(
        suites.check_raw(_open_warehouse(options), _get_row_bounds(options))
    )


def _build_models(options: argparse.Namespace) -> None:
    """Rebuild the staging view and the feature, fact and report tables."""
    warehouse = _open_warehouse(options)
    models.build_all(warehouse)
    models.reconcile_models(warehouse).show(truncate=False)


def _check_models(options: argparse.Namespace) -> None:
    """Run the model checks on the built tables."""
    _report_check_results(suites.check_models(_open_warehouse(options)))


def _refresh(options: argparse.Namespace) -> None:
    """Run the whole daily job; the same input and load time resume an unfinished run."""
    result = refresh.DailyRefresh(
        _open_warehouse(options),
        options.input,
        options.loaded_at,
        _get_row_bounds(options),
        options.retries,
        options.retry_wait,
        options.stop_after,
        _get_database(options) if options.database_table else None,
        options.database_table or RAW_TABLE,
        options.document,
    ).run()
    print(result.outcome)
    if result.failure:
        raise result.failure


def _export(options: argparse.Namespace) -> None:
    """Refresh a table of the database that CARDSIEVE_JDBC_URL, _USER and _PASSWORD name."""
    print(
        _get_database(options).replace_table(
            options.target, _open_warehouse(options).read(options.table)
        )
    )


def _check_database(options: argparse.Namespace) -> None:
    """Run the raw checks on a table of that database, without loading it."""
    database = _get_database(options)
    _report_check_results(
        suites.check_database(
            _get_spark_session(), database, options.target, _get_row_bounds(options)
        )
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge the feed into the gold tables day by day, then run the model checks."""
    warehouse = _open_warehouse(options)
    feed = read_table(warehouse.spark, options.tables, "transaction_feed")
    incremental.merge_feed(warehouse, feed, options.since)
    _report_check_results(suites.check_models(warehouse))


def _merge_reviews(options: argparse.Namespace) -> None:
    """Store the feed's new messages, and merge the investigators' verdicts into their labels."""
    warehouse = _open_warehouse(options)
    table = partial(read_table, warehouse.spark, options.tables)
    labels.store_messages(warehouse, table("transaction_feed"))
    labels.merge_reviews(warehouse, table("label_reviews"))


def _document(options: argparse.Namespace) -> None:
    """Publish the data dictionary of the raw table and the four models."""
    dictionary.publish_dictionary(_open_warehouse(options))


def _migrate(options: argparse.Namespace) -> None:
    """Copy the warehouse to another folder through an export, and compare all rows."""
    target = Warehouse.open(_get_spark_session(), options.target, options.target_prefix)
    _write_or_show(
        migration.migrate(_open_warehouse(options), options.export, target), options
    )


def _train(options: argparse.Namespace) -> None:
    """Fit the scorecard on the raw table and save it for the scoring stream."""
    warehouse = _open_warehouse(options)
    model = scorecard.fit_scorecard(warehouse.read(RAW))
    scorecard.save(warehouse, scorecard.SCORECARD, model).orderBy("position").show(
        truncate=False
    )


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    warehouse = _open_warehouse(options)

    def arrivals(table: str) -> DataFrame:
        return stream_table(warehouse.spark, options.tables, table)

    if options.job == "ingest-lines":
        files = read_table(warehouse.spark, options.tables, "landing_files")
        job = stream_ingest.ingest_lines
        inputs = [Landing(files, arrivals("landing_lines"))]
    elif options.job == "verdicts":
        job = verdicts.match_reviews
        inputs = [arrivals("transaction_feed"), arrivals("label_reviews")]
    else:
        job = _STREAMING_JOBS[options.job]
        inputs = [arrivals("transaction_feed")]
    job(*inputs, warehouse, options.every).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse."""
    _write_or_show(_open_warehouse(options).spark.sql(options.statement), options)


def _obsolete(options: argparse.Namespace) -> None:
    """List the snapshot folders that no table needs any more. Nothing is deleted."""
    for folder in _open_warehouse(options).superseded_snapshots():
        print(folder)


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    query = _discover_queries()[options.query]
    _write_or_show(query(_get_spark_session(), options.tables), options)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in _discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        summary = handler.__doc__
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(command=handler)
        return added

    house, extract, bounds, tables, output, jdbc = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    house.add_argument(
        "--warehouse", required=True, help="folder of the raw, silver, gold layers"
    )
    house.add_argument(
        "--prefix", default="", help="put before the layer names in the catalog"
    )
    extract.add_argument(
        "input", help="a CSV file, or a folder of parts with the same header"
    )
    extract.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="load time, ISO 8601, in UTC unless it names a zone (default: now)",
    )
    bounds.add_argument(
        "--min-rows", type=_bound, default=suites.DEFAULT_ROW_BOUNDS.minimum
    )
    bounds.add_argument(
        "--max-rows",
        type=_bound,
        default=suites.DEFAULT_ROW_BOUNDS.maximum,
        help="or 'none'",
    )
    tables.add_argument("--tables", required=True, help="folder of the input tables")
    output.add_argument(
        "--output", help="write the whole result here as Parquet; else show it"
    )
    jdbc.add_argument("--connections", type=int, default=Database.connections)

    command(_ingest, house, extract).add_argument("--table", default=RAW)
    command(_check_raw, house, bounds)
    command(_build_models, house)
    command(_check_models, house)
    daily = command(_refresh, house, extract, bounds, jdbc)
    daily.add_argument("--retries", type=int, default=refresh.DailyRefresh.retries)
    daily.add_argument(
        "--retry-wait",
        type=float,
        default=refresh.DailyRefresh.retry_wait_seconds,
        help="seconds",
    )
    daily.add_argument("--stop-after", choices=refresh.STEPS + refresh.OPTIONAL_STEPS)
    daily.add_argument(
        "--database-table", help="also load and check this table of the database"
    )
    daily.add_argument(
        "--document", action="store_true", help="end with the data dictionary"
    )
    export = command(_export, house, jdbc)
    export.add_argument("target", help="the table in the database")
    export.add_argument("--table", default=RAW)
    command(_check_database, bounds, jdbc).add_argument(
        "target", help="the table in the database"
    )
    command(_merge, house, tables).add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="the first day of sending",
    )
    command(_merge_reviews, house, tables)
    command(_document, house)
    migrate = command(_migrate, house, output)
    migrate.add_argument("export", help="the folder for the export")
    migrate.add_argument("target", help="the folder of the new warehouse")
    migrate.add_argument("--target-prefix", default="migrated_")
    command(_train, house)
    stream = command(_stream, house, tables)
    stream.add_argument("job", choices=[*_STREAMING_JOBS, "ingest-lines", "verdicts"])
    stream.add_argument(
        "--every", help="interval, such as '1 minute'; else catch up and end"
    )
    command(_sql, house, output).add_argument("statement")
    command(_obsolete, house)
    command(_run, tables, output).add_argument(
        "query", choices=_discover_queries(), metavar="query"
    )
    command(_list)
    return parser


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return models.open_warehouse(
        _get_spark_session(), options.warehouse, options.prefix
    )


def _get_database(options: argparse.Namespace) -> Database:
    login = {
        key: os.environ.get(f"CARDSIEVE_JDBC_{key.upper()}")
        for key in ("user", "password")
    }
    given = {key: value for key, value in login.items() if value}
    return Database(os.environ["CARDSIEVE_JDBC_URL"], given, options.connections)


def _bound(text: str) -> int | None:
    return None if text == "none" else int(text)


def _get_row_bounds(options: argparse.Namespace) -> suites.RowBounds:
    return suites.RowBounds(options.min_rows, options.max_rows)


def _report_check_results(report: CheckReport) -> None:
    report.require_passed()
    print(f"all {len(report.results)} checks passed")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
