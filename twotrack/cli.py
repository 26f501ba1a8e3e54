"""Command-line interface: ``python -m twotrack COMMAND ...`` runs one job."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from twotrack import queries
from twotrack.models import (
    MODEL_SIZES,
    PretrainedModel,
    SpeechModel,
    StoredModel,
    ToneModel,
    save_model,
)
from twotrack.plans.audio_files import download_corpus, split_and_trim_folder
from twotrack.plans.transcribe import (
    JobOptions,
    folder_to_conversation,
    rebuild_conversation,
    transcribe_folder,
)
from twotrack.queries import tone_speech
from twotrack.schemas import TABLES
from twotrack.session import build_session
from twotrack.sources.tables import overwrite_table
from twotrack.streaming.transcription import transcribe_audio_stream

_TONE_MODEL_NAME = "tones"


def get_reports(for_tones: bool = False) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``twotrack.queries`` that take a session and a ``data_dir``, keyed by name.

    Some also require a ``model``, unless ``for_tones`` selects their tone speech variants.
    """
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [
        importlib.import_module(info.name)
        for info in module_infos
        if info.name != tone_speech.__name__
    ]
    modules += [tone_speech] * for_tones
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def _transcribe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transcribe both channels of every call in a folder, and replace the results table."""
    run = transcribe_folder(
        spark,
        args.folder,
        args.output,
        args.pattern,
        _resolve_model(args),
        **_get_job_options(args),
    )
    print(f"{run.n_files} files matched")
    run.results.groupBy("status").count().show()


def _conversation(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of calls into results and an ordered conversation table."""
    conversation_df = folder_to_conversation(
        spark,
        args.folder,
        args.output,
        args.pattern,
        _resolve_model(args),
        **_get_job_options(args),
    )
    conversation_df.show(truncate=60)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the conversation table from stored results."""
    rebuild_conversation(spark, args.results, args.output, args.table_format).show(
        truncate=60
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transcribe calls as they arrive in a folder."""
    paths = (args.folder, args.output, args.checkpoint)
    options = _get_job_options(args) | {"interval": args.interval}
    transcribe_audio_stream(
        spark, *paths, args.pattern, _resolve_model(args), **options
    ).awaitTermination()


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the two channels and a trimmed copy of every call in a folder."""
    split_and_trim_folder(
        spark, args.folder, args.output, args.set_aside, args.trim_ms, args.pattern
    ).show(truncate=60)


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the files of a CSV manifest with the columns file_name and base_url."""
    manifest_df = spark.read.csv(
        args.manifest,
        schema=TABLES["download_manifest"],
        header=True,
        enforceSchema=False,
    )
    download_corpus(manifest_df, args.landing, args.shared).groupBy(
        "status"
    ).count().show()


def _save_model(_: SparkSession, args: argparse.Namespace) -> None:
    """Save a model as an artifact that --model-uri resolves to."""
    model = (
        ToneModel()
        if args.model == _TONE_MODEL_NAME
        else PretrainedModel(args.model, weights=args.weights)
    )
    print(save_model(model, args.uri, args.store).folder)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report over a folder of call tables."""
    report = get_reports(for_tones=args.model == _TONE_MODEL_NAME)[args.name]
    needs_model = "model" in inspect.signature(report).parameters
    if needs_model and not (args.model or args.model_uri):
        raise SystemExit(
            f"The report {args.name} transcribes audio: name a --model or a --model-uri."
        )
    report_df = (
        report(spark, args.data_dir, _resolve_model(args))
        if needs_model
        else report(spark, args.data_dir)
    )
    (overwrite_table(report_df, args.output) if args.output else report_df).show(
        truncate=60
    )


def _resolve_model(args: argparse.Namespace) -> SpeechModel:
    if args.model_uri is None:
        return (
            ToneModel()
            if args.model == _TONE_MODEL_NAME
            else PretrainedModel(args.model)
        )
    return StoredModel(args.model_uri, args.store).pinned()


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        field.name: getattr(args, field.name)
        for field in fields(JobOptions)
        if field.name in args
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twotrack", description="Turn call recordings into conversation tables."
    )
    parser.add_argument(
        "--master", help="the Spark master, if the environment doesn't name one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *path_args: str,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    transcribe = add_command("transcribe", _transcribe, "folder", "output")
    conversation = add_command("conversation", _conversation, "folder", "output")
    rebuild = add_command("rebuild", _rebuild, "results", "output")
    watch = add_command("watch", _watch, "folder", "output", "checkpoint")
    split = add_command("split", _split, "folder", "output", "set_aside")
    add_command("download", _download, "manifest", "landing", "shared")
    save = add_command("save-model", _save_model, "uri")
    report = add_command("report", _report)

    for subparser in (transcribe, conversation, watch, split):
        subparser.add_argument(
            "--pattern",
            default="*.wav",
            help="which file names to take (default: %(default)s)",
        )
    for subparser in (transcribe, conversation, watch, save, report):
        default_model = None if subparser is report else "large-v2"
        subparser.add_argument(
            "--model", choices=[*MODEL_SIZES, _TONE_MODEL_NAME], default=default_model
        )
        subparser.add_argument(
            "--store", help="the folder in which model URIs are looked up"
        )
    for subparser in (transcribe, conversation, watch, report):
        subparser.add_argument(
            "--model-uri", help="use this stored model in place of --model"
        )
    for subparser in (transcribe, conversation, rebuild):
        subparser.add_argument("--table-format", default="parquet")
    for subparser in (transcribe, conversation, watch):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a mono or unreadable file"
        )
        subparser.add_argument(
            "--any-format", action="store_true", help="also decode compressed audio"
        )
    for subparser in (transcribe, conversation):
        subparser.add_argument(
            "--keep-audio", action="store_true", help="store the audio with the results"
        )
        subparser.add_argument(
            "--files-per-task",
            type=int,
            help="list on the executors, and deal out so many files",
        )
    watch.add_argument(
        "--interval", help="keep running and look this often, such as '30 seconds'"
    )
    split.add_argument("--trim-ms", type=int, default=10_000)
    save.add_argument("--weights", help="a checkpoint file to store with the model")
    report.add_argument(
        "name",
        choices=sorted(get_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    report.add_argument("data_dir")
    report.add_argument("--output", help="replace this table by the report")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(
        build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        ),
        args,
    )
