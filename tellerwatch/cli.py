"""Score payments for fraud on Apache Spark. Locations are paths or URLs that every executor can reach."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs import dashboard, intake, release, training
from tellerwatch.ml.registry import NoModelError, load_model, save_model
from tellerwatch.ml.spark_ml import from_spark_ml
from tellerwatch.operators import kpi, wire
from tellerwatch.operators.features import SLIDING, TUMBLING
from tellerwatch.operators.metrics import Grain
from tellerwatch.plans.catalog import named_queries
from tellerwatch.schemas import ARCHIVED_TRANSACTION, WIRE_RECORD
from tellerwatch.session import build_session
from tellerwatch.sources.schema_files import (
    KNOWN_VERSIONS,
    SchemaFileError,
    decode_topic,
)
from tellerwatch.sources.topic import stream_topic
from tellerwatch.sources.training_csv import read_training_csv
from tellerwatch.storage.layout import ServiceTables
from tellerwatch.storage.outlets import Sink, OutsideStore
from tellerwatch.streaming import archiver, delivery, deployment, scorer
from tellerwatch.streaming.dashboard import with_summary
from tellerwatch.streaming.runner import Run, supervise

_TABLE_NAMES = [field.name for field in fields(ServiceTables)]
_MAX_DISPLAY_ROWS = 50


@contextmanager
def _graceful_shutdown() -> Iterator[Callable[[], bool]]:
    """Yield a callable that returns True once SIGINT (Ctrl-C) or SIGTERM has been received."""
    shutdown_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown_event.is_set
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.codec:
        spark.conf.set(wire.CODEC_SETTING, args.codec)
    if args.avro_schema:
        spark.conf.set(wire.SCHEMA_SETTING, args.avro_schema.read_text("utf-8"))
    return stream_topic(spark, args.topic, args.max_batch)


def _build_consumer_tables(
    spark: SparkSession, args: argparse.Namespace
) -> ServiceTables:
    """Return the service tables, configured to forward each batch according to --send and --dashboard."""
    tables = ServiceTables.at(spark, args.tables)
    for name, sink_format in args.send:
        if name not in _TABLE_NAMES:
            raise SystemExit(
                f"tellerwatch: --send takes one of {', '.join(_TABLE_NAMES)}, got {name!r}"
            )
        options = {
            key.removeprefix(f"{name}."): value
            for key, value in args.send_option
            if key.startswith(f"{name}.")
        }
        tables = tables.notifying(name, Sink(sink_format, options))
    return (
        with_summary(tables, args.dashboard) if vars(args).get("dashboard") else tables
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish wire records to the topic as framed Avro, and write incomplete ones to the rejects table."""
    rejected_df = intake.publish(
        spark.read.schema(WIRE_RECORD).parquet(args.records), args.topic, args.rejects
    )
    print(f"{rejected_df.count()} records were rejected and are kept in {args.rejects}")


def decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode each message using the schema file for its schema id; show the first rows, or write all to --out."""
    _write_or_show(
        decode_topic(spark, args.topic, dict(args.schema) or KNOWN_VERSIONS), args.out
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to CSV files and save it as the latest version."""
    windows = SLIDING if args.sliding else TUMBLING
    report = training.train(
        read_training_csv(spark, args.csv), args.models, windows, args.plot_data
    )
    _show(training.require_model(report))


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on the archive, and promote the model only if it improves the silhouette score on the latest day."""
    _show(
        release.release(
            ServiceTables.at(spark, args.tables).archive.read(),
            args.models,
            args.decisions,
        )
    )


def import_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a fitted Spark ML model as the latest version."""
    save_model(spark, args.models, from_spark_ml(PipelineModel.load(args.spark_ml)))


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert every transaction from the topic into the archive."""
    tables = _build_consumer_tables(spark, args)
    if args.start_from:
        archiver.seed_archive(
            tables, spark.read.schema(ARCHIVED_TRANSACTION).parquet(args.start_from)
        )
    run_config = deployment.archive_run_config(args.checkpoints, args.every)
    with _graceful_shutdown() as stop_requested:
        supervise(
            archiver.start_archiving(
                _read_message_stream(spark, args), tables, run_config
            ),
            until=stop_requested,
        )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the topic with the latest model and write to the alerts and metrics tables."""
    model = load_model(spark, args.models)
    tables = _build_consumer_tables(spark, args)
    run_config = deployment.scoring_run_config(args.checkpoints, args.every)
    with _graceful_shutdown() as stop_requested:
        supervise(
            scorer.start_scoring(
                _read_message_stream(spark, args), model, tables, run_config, args.count
            ),
            until=stop_requested,
        )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the archive and score consumers concurrently."""
    model = load_model(spark, args.models)
    tables = _build_consumer_tables(spark, args)
    messages_df = _read_message_stream(spark, args)
    with _graceful_shutdown() as stop_requested:
        deployment.run_consumers(
            messages_df,
            model,
            tables,
            args.checkpoints,
            args.every,
            args.count,
            stop_requested,
        )


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each day's transactions, alerts and metrics directly to a keyed store through any Spark data source."""
    model = load_model(spark, args.models)
    store = OutsideStore(args.format, dict(args.option), dict(args.table_name))
    run_config = Run(f"{args.checkpoints}/delivery")
    with _graceful_shutdown() as stop_requested:
        supervise(
            delivery.start_delivery(
                _read_message_stream(spark, args), model, store, run_config, args.count
            ),
            until=stop_requested,
        )


def train_and_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a model, score the topic's backlog with it, and show the dashboard KPIs."""
    training_df = read_training_csv(spark, args.csv)
    tables = _build_consumer_tables(spark, args)
    run_config = deployment.scoring_run_config(args.checkpoints)
    _show(
        deployment.train_and_score(
            training_df,
            _read_message_stream(spark, args),
            args.models,
            tables,
            run_config,
        )
    )


def summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the dashboard cards, and also write the KPI summary as JSON if --out is set."""
    metrics_df = ServiceTables.at(spark, args.tables).metrics.read()
    if args.out:
        dashboard.export_summary(metrics_df, args.out)
    _show(kpi.dashboard_cards(metrics_df))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table and list the directories that can be expired."""
    tables = ServiceTables.at(spark, args.tables)
    for name in _TABLE_NAMES:
        for obsolete_dir in getattr(tables, name).compact():
            print(obsolete_dir)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a whole table to any Spark data source. In a keyed store such as Cassandra, this is an upsert."""
    table_df = getattr(ServiceTables.at(spark, args.tables), args.table).read()
    Sink(args.format, dict(args.option))(
        table_df.select(args.columns or table_df.columns)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of tables; show the first rows, or write all to --out."""
    _write_or_show(named_queries()[args.name](spark, args.data), args.out)


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _id_and_file(text: str) -> tuple[int, str]:
    schema_id, path = _key_and_value(text)
    return int(schema_id), path


_KEY_VALUE_OPTIONS = {"type": _key_and_value, "action": "append", "default": []}
_ARGUMENTS = {
    "--topic": {
        "required": True,
        "help": "kafka://brokers/name, or a folder of Parquet messages",
    },
    "--tables": {
        "required": True,
        "help": "folder of the archive, alerts and metrics tables",
    },
    "--checkpoints": {
        "required": True,
        "help": "folder in which each consumer keeps its progress",
    },
    "--models": {"required": True, "help": "table of saved models"},
    "--decisions": {
        "required": True,
        "help": "table for both models' figures and the decision between them",
    },
    "--csv": {"required": True, "help": "training CSV file, folder or pattern"},
    "--records": {
        "required": True,
        "help": "Parquet table of the seven fields, with the time as text",
    },
    "--rejects": {"required": True, "help": "table for the records that lack a field"},
    "--spark-ml": {
        "required": True,
        "help": "folder of a saved PipelineModel: assembler, scaler and k-means",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--format": {
        "required": True,
        "help": "data source, such as csv, jdbc or org.apache.spark.sql.cassandra",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 seconds', instead of ending with the backlog"
    },
    "--max-batch": {
        "type": int,
        "help": "size of a micro-batch: messages for Kafka, bytes for a folder",
    },
    "--count": {
        "type": Grain,
        "choices": list(Grain),
        "default": Grain.TRANSACTIONS,
        "help": "what metrics count",
    },
    "--start-from": {
        "help": "Parquet table of archived transactions to create the archive from"
    },
    "--sliding": {
        "action": "store_true",
        "help": "train on the sliding windows that scoring uses",
    },
    "--plot-data": {"help": "table for every point's features and cluster"},
    "--columns": {"nargs": "+", "help": "write these columns only"},
    "--option": {
        **_KEY_VALUE_OPTIONS,
        "help": "KEY=VALUE for the data source; deliver fills in {table} and {batch}",
    },
    "--table-name": {
        **_KEY_VALUE_OPTIONS,
        "help": "TABLE=NAME: the store's name for transactions, fraud_alerts or metrics",
    },
    "--schema": {
        **_KEY_VALUE_OPTIONS,
        "type": _id_and_file,
        "help": "ID=FILE: the .avsc file for a schema id",
    },
    "--send": {
        **_KEY_VALUE_OPTIONS,
        "help": "TABLE=FORMAT: also append each batch's rows of that table to a data source",
    },
    "--send-option": {
        **_KEY_VALUE_OPTIONS,
        "help": "TABLE.KEY=VALUE for that table's data source",
    },
    "--dashboard": {
        "help": "folder that gets the summary as JSON after each scored batch"
    },
    "--codec": {
        "choices": list(wire.CODECS),
        "help": "how to decode messages; jvm needs the package spark-avro",
    },
    "--avro-schema": {
        "type": Path,
        "help": ".avsc file of the messages, if their fields are more or in another order",
    },
    "--out": {"help": "folder to write to"},
    "table": {"choices": _TABLE_NAMES},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}

_SOURCE_ARGS = ("--topic", "--checkpoints", "--max-batch", "--codec", "--avro-schema")
_STREAM_ARGS = (*_SOURCE_ARGS, "--tables", "--send", "--send-option")
_SCORING_ARGS = (*_STREAM_ARGS, "--models", "--dashboard")
_COMMANDS = {
    publish: ("--records", "--topic", "--rejects"),
    decode: ("--topic", "--schema", "--out"),
    train: ("--csv", "--models", "--sliding", "--plot-data"),
    retrain: ("--tables", "--models", "--decisions"),
    import_model: ("--spark-ml", "--models"),
    archive: (*_STREAM_ARGS, "--every", "--start-from"),
    score: (*_SCORING_ARGS, "--every", "--count"),
    consume: (*_SCORING_ARGS, "--every", "--count"),
    deliver: (
        *_SOURCE_ARGS,
        "--models",
        "--count",
        "--format",
        "--option",
        "--table-name",
    ),
    train_and_score: (*_SCORING_ARGS, "--csv"),
    summary: ("--tables", "--out"),
    compact: ("--tables",),
    export: ("table", "--tables", "--format", "--option", "--columns"),
    query: ("name", "--data", "--out"),
}


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in named_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tellerwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command. By default, parse `sys.argv` and build a SparkSession."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (NoModelError, SchemaFileError) as error:
        raise SystemExit(f"tellerwatch: {error}") from error
