"""Command-line interface with one subcommand per job. All jobs operate on the archive under `--root`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from talekin import schemas
from talekin.functions.encoders import Encoder, create_encoder
from talekin.operators import corpus, tag_reports
from talekin.plans import erasure, loading, neighbours, training, vectors, weekly
from talekin.plans.recommenders import (
    Recommender,
    UnknownWorkError,
    semantic_recommender,
)
from talekin.plans.serving import Entries
from talekin.plans.workspace import Workspace
from talekin.runtime import build_session
from talekin.settings import (
    TOP_N,
    BlockWeights,
    IntakeSettings,
    ModelSettings,
    TagRules,
)
from talekin.sources.export import read_parquet, read_tag_rules
from talekin.sources.raw_zone import read_object_files
from talekin.sources.tables import SchemaMismatchError, Tables
from talekin.streaming.refresh import ingest_raw_writes

Options = argparse.Namespace


def run_import(workspace: Workspace, options: Options) -> None:
    """Import works, tags and work-tag links into a new archive from Parquet or a database."""
    if options.folder:
        source = Tables.from_folder(workspace.spark, options.folder)
    else:
        source = Tables.from_database(
            workspace.spark, dict(options.jdbc), dict(options.table)
        )
    imported = Tables.of(loading.import_tables(source, workspace.tables))
    print(
        "imported "
        + ", ".join(f"{df.count()} {name}" for name, df in imported._asdict().items())
    )


def run_import_raw(workspace: Workspace, options: Options) -> None:
    """Initialize the raw zone from a bucket or folder with one works/<id>.json file per record."""
    workspace.raw_zone.fill(read_object_files(workspace.spark, options.bucket))


def run_weekly(workspace: Workspace, options: Options) -> None:
    """Land new and stale works in the raw zone, load recent records and embed the corpus. Rerun to resume."""
    intake = IntakeSettings(
        options.run_time,
        options.pairing,
        options.language,
        timedelta(options.refresh_days),
        options.cap,
    )
    catalog_df = read_parquet(workspace.spark, options.catalog, schemas.CATALOG_SCHEMA)
    result = weekly.refresh(
        catalog_df,
        workspace,
        intake,
        _load_tag_rules(workspace, options),
        _create_encoder(options),
    )
    print(
        f"landed {result.landed}, loaded {result.load.loaded}, embedded {result.embedding.upserted}"
    )


def run_follow(workspace: Workspace, options: Options) -> None:
    """Incrementally load and embed the records written to the raw zone since the last run."""
    raw_stream = workspace.raw_zone.stream(options.files_per_batch)
    ingest_raw_writes(
        raw_stream,
        workspace,
        options.run_time,
        _load_tag_rules(workspace, options),
        _create_encoder(options),
    )


def run_rebuild(workspace: Workspace, options: Options) -> None:
    """Reload the entire raw zone, regardless of record age."""
    print(f"loaded {loading.rebuild(workspace, options.run_time).loaded}")


def run_take_down(workspace: Workspace, options: Options) -> None:
    """Delete works and tags along with their links and vectors."""
    takedowns_df = read_parquet(
        workspace.spark, options.orders, schemas.TAKEDOWN_SCHEMA
    )
    loading.take_down(takedowns_df, workspace.tables)
    if workspace.vectors.exists():
        vectors.prune(takedowns_df, workspace.vectors)


def run_erase(workspace: Workspace, options: Options) -> None:
    """Take down works, purge their raw records and retrain the model without them."""
    takedowns_df = read_parquet(
        workspace.spark, options.orders, schemas.TAKEDOWN_SCHEMA
    )
    try:
        settings = training.LexicalModel.load(
            workspace.spark, _get_model_root(options)
        ).settings
    except FileNotFoundError:
        settings = ModelSettings(_load_tag_rules(workspace, options))
    erased = erasure.erase(takedowns_df, workspace, _get_model_root(options), settings)
    print(
        "removed "
        + ", ".join(f"{count} {name}" for name, count in erased._asdict().items())
    )


def run_drop_unused_tags(workspace: Workspace, options: Options) -> None:
    """Delete tags that are not linked to any work."""
    loading.drop_unused_tags(workspace.tables)


def run_compact(workspace: Workspace, options: Options) -> None:
    """Compact the upserts in the table and vector stores, then list unreferenced folders."""
    for store in (workspace.tables, workspace.vectors):
        store.compact()
    for dataset in (
        workspace.tables,
        workspace.vectors,
        workspace.quarantine,
        workspace.raw_zone,
    ):
        for folder in dataset.unused_folders():
            print(folder)


def run_train(workspace: Workspace, options: Options) -> None:
    """Fit the lexical model on the stored works."""
    rules = _load_tag_rules(workspace, options)
    weights = BlockWeights(*options.weights)
    settings = ModelSettings(
        rules, options.max_tag_terms, options.max_summary_terms, weights=weights
    )
    num_works, num_features = training.train(
        Tables.of(workspace.tables.latest()), _get_model_root(options), settings
    ).shape
    print(f"trained on {num_works} works and {num_features} features")


def run_embed(workspace: Workspace, options: Options) -> None:
    """Embed all stored works and upsert them into the vector table."""
    tables = Tables.of(workspace.tables.latest())
    rules = _load_tag_rules(workspace, options)
    print(
        f"embedded {vectors.embed_corpus(tables, rules, _create_encoder(options), workspace.vectors).upserted}"
    )


def run_switch_encoder(workspace: Workspace, options: Options) -> None:
    """Overwrite the vector table with embeddings from a different encoder."""
    tables = Tables.of(workspace.tables.latest())
    rules = _load_tag_rules(workspace, options)
    print(
        f"embedded {vectors.switch_encoder(tables, rules, _create_encoder(options), workspace.vectors).upserted}"
    )


def run_publish(workspace: Workspace, options: Options) -> None:
    """Publish each work's raw record, tags and vector for lookup by id."""
    tables = Tables.of(workspace.tables.latest())
    points_df = workspace.vectors.latest().read("points")
    Entries.publish(
        workspace.raw_zone.read(), tables, points_df, f"{options.root}/entries"
    )


def run_fetch(workspace: Workspace, options: Options) -> None:
    """Print the published entry for a work."""
    _show_rows(
        Entries.load(workspace.spark, f"{options.root}/entries").fetch(options.work_id),
        1,
    )


def run_recommend(workspace: Workspace, options: Options) -> None:
    """Print the works most similar to the given work."""
    _show_rows(
        _load_recommender(workspace, options).recommend(options.work_id, options.top),
        options.top,
    )


def run_neighbours(workspace: Workspace, options: Options) -> None:
    """Precompute approximate nearest neighbours for every work, or refresh existing results."""
    root = f"{options.root}/neighbours/{'semantic' if options.semantic else 'lexical'}"
    recommender = _load_recommender(workspace, options)
    if options.refresh:
        result = neighbours.refresh_neighbours(recommender, root)
        print(
            f"kept {result.kept}, changed {result.changed}, added {result.added}, removed {result.removed}"
        )
    else:
        print(
            f"wrote {neighbours.precompute_neighbours(recommender, root, options.top).count()} rows"
        )


def run_inspect(workspace: Workspace, options: Options) -> None:
    """Print a work's tags before and after cleaning."""
    work_ids_df = workspace.spark.sql("SELECT :id AS work_id", {"id": options.work_id})
    tables = corpus.filter_by_work_ids(
        Tables.of(workspace.tables.latest()), work_ids_df, count=1
    )
    _show_rows(corpus.inspect_tags(tables, _load_tag_rules(workspace, options)), 1)


def run_top_tags(workspace: Workspace, options: Options) -> None:
    """Print the highest-weighted tag terms in the model."""
    model = training.LexicalModel.load(workspace.spark, _get_model_root(options))
    _show_rows(
        tag_reports.top_tag_features(model.matrix, model.tag_vocabulary, options.top),
        options.top,
    )


def _get_model_root(options: Options) -> str:
    return f"{options.root}/model"


def _load_tag_rules(workspace: Workspace, options: Options) -> TagRules:
    return read_tag_rules(workspace.spark, options.cast) if options.cast else TagRules()


def _create_encoder(options: Options) -> Encoder:
    return create_encoder(options.sentence_model)


def _load_recommender(workspace: Workspace, options: Options) -> Recommender:
    if options.semantic:
        return semantic_recommender(workspace.vectors.latest().read("points"))
    return training.LexicalModel.load(
        workspace.spark, _get_model_root(options)
    ).recommender


def _show_rows(rows: DataFrame, count: int) -> None:
    rows.show(count, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="talekin", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--root",
        required=True,
        help="folder of the archive's raw zone, tables, vectors and model",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_arguments = {
        "work_id": {"type": int},
        "orders": {"help": "Parquet table with work_id and tag_id"},
        "--run-time": {
            "type": _parse_timestamp,
            "required": True,
            "help": "ISO time that names the run; UTC unless stated",
        },
        "--cast": {
            "help": "Parquet table of first_name, surname and drop_alone, for tag cleaning"
        },
        "--sentence-model": {
            "help": "folder with model.onnx and tokenizer.json; without it, words are hashed"
        },
        "--semantic": {
            "action": "store_true",
            "help": "use the vectors, not the lexical model",
        },
        "--top": {
            "type": _parse_positive_int,
            "default": TOP_N,
            "help": "number of results",
        },
    }

    def add_command(
        name: str, handler: Callable[[Workspace, Options], None], *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **shared_arguments[argument])
        return subparser

    import_parser = add_command("import", run_import)
    source_group = import_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="holds works.parquet, tag_names.parquet and work_tags.parquet"
    )
    source_group.add_argument(
        "--jdbc",
        type=_parse_key_value,
        nargs="+",
        metavar="OPTION=VALUE",
        help="Spark's JDBC options",
    )
    import_parser.add_argument(
        "--table",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="TABLE=NAME_IN_DATABASE",
    )

    add_command("import-raw", run_import_raw).add_argument("bucket")

    weekly_parser = add_command(
        "weekly", run_weekly, "--run-time", "--cast", "--sentence-model"
    )
    weekly_parser.add_argument(
        "--catalog", required=True, help="Parquet table of the crawler's sightings"
    )
    weekly_parser.add_argument(
        "--pairing", required=True, help="the relationship tag to follow"
    )
    weekly_parser.add_argument("--language", default=IntakeSettings.language)
    weekly_parser.add_argument(
        "--refresh-days", type=float, default=IntakeSettings.refresh_age.days
    )
    weekly_parser.add_argument(
        "--cap",
        type=_parse_positive_int,
        default=IntakeSettings.cap,
        help="the most works to land",
    )
    weekly_parser.add_argument("--no-cap", dest="cap", action="store_const", const=None)

    follow_parser = add_command(
        "follow", run_follow, "--run-time", "--cast", "--sentence-model"
    )
    follow_parser.add_argument(
        "--files-per-batch",
        type=_parse_positive_int,
        help="work through a backlog in batches of this size",
    )

    add_command("rebuild", run_rebuild, "--run-time")
    add_command("take-down", run_take_down, "orders")
    add_command("erase", run_erase, "orders", "--cast")
    add_command("drop-unused-tags", run_drop_unused_tags)
    add_command("compact", run_compact)

    train_parser = add_command("train", run_train, "--cast")
    train_parser.add_argument(
        "--max-tag-terms", type=int, default=ModelSettings.max_tag_terms
    )
    train_parser.add_argument(
        "--max-summary-terms", type=int, default=ModelSettings.max_summary_terms
    )
    train_parser.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=BlockWeights(),
        metavar=("TAGS", "SUMMARY", "META"),
    )

    add_command("embed", run_embed, "--cast", "--sentence-model")
    add_command("switch-encoder", run_switch_encoder, "--cast", "--sentence-model")
    add_command("publish", run_publish)
    add_command("fetch", run_fetch, "work_id")
    add_command("recommend", run_recommend, "work_id", "--semantic", "--top")
    neighbours_parser = add_command("neighbours", run_neighbours, "--semantic", "--top")
    neighbours_parser.add_argument(
        "--refresh",
        action="store_true",
        help="search anew only where works have changed",
    )
    add_command("inspect", run_inspect, "work_id", "--cast")
    add_command("top-tags", run_top_tags, "--top").set_defaults(top=30)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("talekin").setLevel(logging.INFO)
    expected_errors = (
        UnknownWorkError,
        SchemaMismatchError,
        vectors.EncoderMismatchError,
        FileNotFoundError,
        FileExistsError,
    )
    try:
        options.run(Workspace.under(build_session(), options.root), options)
    except expected_errors as error:
        raise SystemExit(f"talekin: {error}") from error
