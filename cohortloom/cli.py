"""The command line: ``python -m cohortloom <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.catalog import get_builtin_queries
from cohortloom.errors import PreconditionError
from cohortloom.model.build import (
    CORE_TABLES,
    DERIVED_TABLES,
    build_derived,
    get_source_records,
)
from cohortloom.model.summary import count_rows_and_persons
from cohortloom.plans import analyse, cutting, etl, extract, stages, upgrade
from cohortloom.plans.config import (
    KEEP_RULES,
    read_settings,
    parse_run_config,
    parse_study,
)
from cohortloom.plans.inputs import open_staging, open_vocabulary
from cohortloom.quality.integrity import integrity_report
from cohortloom.quality.preconditions import check_study, raise_on_error
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.session import build_session
from cohortloom.sources.adhoc import run_sql
from cohortloom.sources.lines import (
    Export,
    read_export_folder,
    read_exports,
    read_vocabulary_folder,
)
from cohortloom.sources.publishing import publish_export
from cohortloom.sources.staging_store import load_export_folders
from cohortloom.sources.store import TableStore
from cohortloom.sources.vocabulary_files import read_local_mappings
from cohortloom.vocabulary.concepts import Vocabulary

log = logging.getLogger("cohortloom")

Arguments = argparse.Namespace

# The settings of a configuration file that an option can override, with how to read each.
_OVERRIDES = {
    "source_dir": str,
    "vocabulary_dir": str,
    "output_dir": str,
    "reserve_dir": str,
    "export_dir": str,
    "n_patients": int,
    "pool_percent": int,
    "seed": int,
    "disease_code": str,
    "as_of": date.fromisoformat,
    "keep": str,
    "state": str,
    "min_age": int,
    "max_age": int,
}


def _load_settings(arguments: Arguments) -> dict:
    overrides = {
        name: getattr(arguments, name, None) for name in (*_OVERRIDES, "multiline")
    }
    return read_settings(arguments.config, **overrides)


def _log_paths(store: TableStore) -> None:
    for table in store:
        log.info("%s is in %s", table, ", ".join(store.paths(table)))


def _study(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Extract a disease sample, map it to the model and write the four results."""
    config = parse_run_config(_load_settings(arguments))
    stages.run_study(spark, config, arguments.first_stage, arguments.last_stage)
    if arguments.last_stage != "analyse":
        return None
    results = TableStore(spark, config.results_dir)
    _log_paths(results)
    return stages.summarize_study(results)


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Count the inputs of a study, and fail if it could not be run."""
    config = parse_run_config({"output_dir": ""} | _load_settings(arguments))
    staging = open_staging(spark, config.source_dir, config.multiline)
    vocabulary = open_vocabulary(spark, config.vocabulary_dir)
    quota = stages.resolve_sample_size(
        staging, config, stages.get_eligible_patients(staging, config)
    )
    report = materialize(
        check_study(staging, vocabulary, config.study.disease_code, quota)
    )
    report.orderBy("check_name").show(truncate=False)
    raise_on_error(report)


def _etl(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load export and vocabulary files, and store the model made from them."""
    folders = arguments.export, arguments.vocabulary, arguments.model
    return etl.run_etl(
        spark, *folders, arguments.as_of, arguments.delimiter, arguments.multiline
    )


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load export folders into typed staging tables, and report on every file in them."""
    return load_export_folders(
        arguments.exports, TableStore(spark, arguments.staging), arguments.multiline
    )


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Write an extract or any other staging tables as an export."""
    export = TableStore(spark, arguments.export)
    publish_export(open_staging(spark, arguments.staging), export)
    _log_paths(export)


def _receive(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append export folders of any names to a staging store, leaving out files that it has had before."""
    lines = read_exports(spark, arguments.exports, arguments.multiline)
    return extract.append_exports(lines, TableStore(spark, arguments.staging))


def _upgrade(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy a model with its events moved to the concepts of another vocabulary release."""
    return upgrade.run_upgrade(
        spark,
        arguments.model,
        arguments.vocabulary,
        arguments.output,
        arguments.delimiter,
    )


def _append(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Add the export files that a model made by 'etl' does not have yet."""
    lines = Export(spark, arguments.export, arguments.multiline).records
    vocabulary = open_vocabulary(spark, arguments.model)
    return etl.append_batches(
        lines, vocabulary, TableStore(spark, arguments.model), arguments.as_of
    )


def _derive(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Complete a model made by 'etl' with eras, costs, providers, mapping tables and the like."""
    model = TableStore(spark, arguments.model)
    local_mappings = read_local_mappings(
        read_vocabulary_folder(spark, arguments.vocabulary), arguments.delimiter
    )
    model.require("concept", "drug_strength")
    build_derived(model, get_source_records(model), Vocabulary(model), local_mappings)
    return count_rows_and_persons(model, DERIVED_TABLES)


def _verify(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the events in a stored model that break each of its rules."""
    model = TableStore(spark, arguments.model)
    model.require(*CORE_TABLES, "concept")
    return integrity_report(model, Vocabulary(model))


def _analyse(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the four study results from a stored model."""
    study = parse_study(_load_settings(arguments))
    results = analyse.run_analyses(
        spark,
        arguments.model,
        arguments.results,
        study,
        sort_progression=arguments.sorted,
    )
    _log_paths(results)
    return analyse.summarize_results(results)


def _characterize(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Describe what a disease's cohort in a stored model has on record around its diagnosis."""
    code = parse_study(_load_settings(arguments)).disease_code
    return analyse.run_characterization(spark, arguments.model, arguments.results, code)


def _cut(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy a model's disease cohort, with the vocabulary that it needs, into a model of its own."""
    vocabulary = (
        open_vocabulary(spark, arguments.vocabulary_dir)
        if arguments.vocabulary_dir
        else None
    )
    return cutting.subset_model(
        spark,
        arguments.model,
        arguments.output,
        parse_study(_load_settings(arguments)),
        vocabulary,
    )


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the subfolders of an output folder that hold only earlier versions, and may be removed."""
    for path in TableStore(spark, arguments.folder).superseded_paths():
        print(path)


def _merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append export batches to existing staging data, table by table, as CSV."""
    lines = read_export_folder(spark, arguments.export, arguments.multiline)
    return extract.merge_batches(
        open_staging(spark, arguments.existing),
        lines,
        TableStore(spark, arguments.output),
    )


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer a SQL query from the tables in any job's output folder."""
    return run_sql(
        spark, TableStore(spark, arguments.folder), arguments.text, arguments.parameters
    )


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    query = get_builtin_queries()[arguments.name]
    if not arguments.output:
        return query(spark, arguments.data)
    stores_tables = "output" in inspect.signature(query).parameters
    result = query(
        spark, arguments.data, **({"output": arguments.output} if stores_tables else {})
    )
    answers = TableStore(spark, f"{arguments.output}/answers")
    saved = answers.save(arguments.name, result, arguments.format)
    _log_paths(answers)
    return saved


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Clinical data preparation and cohort analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if not given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="N",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *positionals: str, options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        for name in options:
            choices = KEEP_RULES if name == "keep" else None
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OVERRIDES.get(name, str),
                choices=choices,
            )
        return added

    study = command(_study, options=["config", *_OVERRIDES])
    study.add_argument("--first-stage", choices=stages.STAGES, default="extract")
    study.add_argument("--last-stage", choices=stages.STAGES, default="analyse")
    check = command(
        _check,
        options=[
            "config",
            "source_dir",
            "vocabulary_dir",
            "n_patients",
            "disease_code",
        ],
    )
    gathering = command(_load, "staging"), command(_receive, "staging")
    for each in gathering:
        each.add_argument("exports", nargs="+", help="export folders, oldest first")
    mapping = command(_etl, "export", "vocabulary", "model", options=["as_of"])
    adding = command(_append, "export", "model", options=["as_of"]), command(
        _merge, "existing", "export", "output"
    )
    for each in (study, check, *gathering, mapping, *adding):
        each.add_argument(
            "--multiline",
            action="store_const",
            const=True,
            help="let quoted fields hold line breaks",
        )
    command(_publish, "staging", "export")
    for reading in (
        mapping,
        command(_derive, "vocabulary", "model"),
        command(_upgrade, "model", "vocabulary", "output"),
    ):
        reading.add_argument(
            "--delimiter", default="\t", help="of the vocabulary files (default: tab)"
        )
    command(_characterize, "model", "results", options=["config", "disease_code"])
    command(
        _cut, "model", "output", options=["config", "disease_code", "vocabulary_dir"]
    )
    command(_superseded, "folder")
    command(_verify, "model")
    analysis = command(_analyse, "model", "results", options=["config", "disease_code"])
    analysis.add_argument(
        "--sorted",
        action="store_true",
        help="order the marker results by patient and date",
    )
    command(_sql, "folder", "text").add_argument(
        "parameters", nargs="*", help="values for the query's ? marks"
    )
    query = command(_query, options=["output"])
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data")
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def run(spark: SparkSession, arguments: Arguments) -> int:
    """Carry out a parsed command, and return the exit status."""
    try:
        result = arguments.action(spark, arguments)
    except PreconditionError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(arguments.show, truncate=60)
    return 0


def parse(argv: Sequence[str] | None = None) -> Arguments:
    return _parser().parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(arguments.master) as spark:
        return run(spark, arguments)
