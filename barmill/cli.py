"""Command-line interface with one subcommand per job. Paths may be local or any URI Spark reads."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas
from barmill.boosting.model import Ensemble
from barmill.boosting.profiles import PROFILES, list_member_names
from barmill.errors import BarmillError
from barmill.operators.splits import DEFAULT_SPLIT_CONFIG, SplitConfig, TrainingData
from barmill.plans import forecast, ingest, training
from barmill.plans.history import (
    open_history_table,
    merge_responses,
    initialize_history,
)
from barmill.queries.catalogue import discover_queries
from barmill.runtime import build_session
from barmill.sources import parquet
from barmill.sources.models import ModelFolder
from barmill.streaming import bars, feeds, quotes
from barmill.streaming.folder import FolderIngestJob

logger = logging.getLogger("barmill")

_PROFILES_BY_NAME = {profile.name: profile for profile in PROFILES}

_OPTIONS = {
    "responses": {
        "help": "landed responses, as Parquet or as JSON lines (.json, .jsonl)"
    },
    "tickers": {
        "help": "the tickers to fetch, as Parquet or as text with one per line (.txt)"
    },
    "archive": {"help": "the Parquet archive of all bars that ever landed"},
    "history": {"help": "the folder of the daily history"},
    "inbox": {"help": "the folder in which Parquet files keep landing"},
    "raw": {"help": "the folder of per-ticker CSV files"},
    "processed": {"help": "the folder for the feature table and the logs"},
    "features": {"help": "the folder of a stored Parquet feature table"},
    "models": {"help": "the folder of the saved ensemble"},
    "output": {"help": "the folder for the result"},
    "logs": {"help": "the folder for the records of steps and of skipped input"},
    "data": {"help": "the folder of input tables"},
    "name": {
        "help": "a name from 'list'",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "strict": {
        "help": "abort on an unreadable file",
        "action": "store_true",
        "default": False,
    },
    "time_zone": {
        "help": "the exchange's time zone",
        "default": schemas.EXCHANGE_TIME_ZONE,
    },
    "interval": {
        "help": "such as '1 minute'; without it, catch up and end",
        "default": None,
    },
    "skip_days": {
        "help": "days to skip",
        "type": int,
        "default": DEFAULT_SPLIT_CONFIG.skip_days,
    },
    "valid_days": {
        "help": "validation days",
        "type": int,
        "default": DEFAULT_SPLIT_CONFIG.valid_days,
    },
    "folds": {
        "help": "the number of folds",
        "type": int,
        "default": DEFAULT_SPLIT_CONFIG.n_folds,
    },
    "profile": {"help": "the member's profile", "choices": list(_PROFILES_BY_NAME)},
    "fold": {"help": "the member's fold, from 0", "type": int},
}


def _fetch(responses: str, tickers: str, raw: str, logs: str, time_zone: str) -> None:
    """Write the latest valid response for each listed ticker to the raw folder."""
    report_df = ingest.fetch_to_folder(
        *_read_responses_and_tickers(responses, tickers), raw, logs, time_zone
    )
    report_df.groupBy("outcome").count().orderBy("outcome").show()


def _clean(raw: str, output: str, logs: str, strict: bool) -> None:
    """Combine the raw folder into one deduplicated CSV dataset."""
    ingest.clean_and_combine(_get_spark(), raw, output, logs, strict)


def _ingest(
    responses: str,
    tickers: str,
    raw: str,
    output: str,
    logs: str,
    strict: bool,
    time_zone: str,
) -> None:
    """Run fetch and then clean."""
    input_dfs = _read_responses_and_tickers(responses, tickers)
    ingest.run_nightly_ingest(*input_dfs, raw, output, logs, strict, time_zone)


def _merge(
    archive: str, responses: str, tickers: str, history: str, time_zone: str
) -> None:
    """Merge fetched bars into the daily history table."""
    initialize_history(
        _get_spark().read.schema(schemas.DAILY_BARS_SCHEMA).parquet(archive), history
    )
    merge_responses(
        *_read_responses_and_tickers(responses, tickers), history, time_zone
    )


def _train(
    raw: str, processed: str, models: str, skip_days: int, valid_days: int, folds: int
) -> None:
    """Compute features from the raw folder, then train and publish the ensemble."""
    split_config = SplitConfig(skip_days, valid_days, folds)
    members_df = training.train_from_files(
        _get_spark(), raw, processed, models, rule=split_config
    )
    members_df.show(members_df.count())


def _train_history(
    history: str,
    processed: str,
    models: str,
    skip_days: int,
    valid_days: int,
    folds: int,
) -> None:
    """Compute features from the daily history, then train and publish the ensemble."""
    daily_df = open_history_table(_get_spark(), history).read()
    split_config = SplitConfig(skip_days, valid_days, folds)
    members_df = training.train_from_bars(
        daily_df, processed, models, rule=split_config
    )
    members_df.show(members_df.count())


def _train_features(
    features: str, models: str, skip_days: int, valid_days: int, folds: int
) -> None:
    """Train and publish the ensemble from a stored feature table."""
    split_config = SplitConfig(skip_days, valid_days, folds)
    members_df = training.train_from_stored_features(
        _get_spark(), features, models, split_config
    )
    members_df.show(members_df.count())


def _refit(
    features: str,
    models: str,
    profile: str,
    fold: int,
    skip_days: int,
    valid_days: int,
    folds: int,
) -> None:
    """Retrain one member from a stored feature table, leaving the others unchanged."""
    data = TrainingData(
        _get_spark().read.parquet(features), SplitConfig(skip_days, valid_days, folds)
    )
    member = training.refit_member(data, models, _PROFILES_BY_NAME[profile], fold)
    logger.info(
        "published %s: %d trees, R2 %.4f",
        member.name,
        len(member.trees),
        member.report.r2,
    )


def _score(features: str, models: str, output: str, folds: int) -> None:
    """Write a forecast for every row of a stored feature table."""
    required_members = list_member_names(n_folds=folds)
    forecast.score_stored_features(
        _get_spark(), features, models, output, required_members
    )


def _track_record(archive: str, models: str, output: str, folds: int) -> None:
    """Backfill past nightly forecasts and evaluate them against realized returns."""
    archive_df = _get_spark().read.schema(schemas.DAILY_BARS_SCHEMA).parquet(archive)
    forecast.backfill_forecast_log(archive_df, _load_ensemble(models, folds), output)


def _forecast(
    responses: str,
    tickers: str,
    raw: str,
    models: str,
    output: str,
    logs: str,
    time_zone: str,
    folds: int,
) -> None:
    """Refresh the raw folder and write a forecast for each listed ticker."""
    input_dfs = _read_responses_and_tickers(responses, tickers)
    ensemble = _load_ensemble(models, folds)
    forecast.run_daily_forecast(
        *input_dfs, ensemble, raw, output, logs, time_zone=time_zone
    )


def _stream_quotes(inbox: str, tickers: str, output: str, interval: str | None) -> None:
    """Append bars from incoming responses to one table and failures to another."""
    stream_df = feeds.read_feed(_get_spark(), inbox, schemas.QUOTE_RESPONSES_SCHEMA)
    job = quotes.QuoteIngestJob(_get_spark(), output)
    job.start(stream_df, _read_tickers(tickers), interval).awaitTermination()


def _stream_folder(raw: str, output: str, interval: str | None) -> None:
    """Ingest bars from new files in the raw folder into a combined table."""
    job = FolderIngestJob(_get_spark(), raw, output)
    job.catch_up()
    if interval:
        job.start(interval=interval).awaitTermination()


def _stream_features(inbox: str, output: str, interval: str | None) -> None:
    """Incrementally update a feature table from incoming bars."""
    stream_df = feeds.read_feed(_get_spark(), inbox, schemas.DAILY_BARS_SCHEMA)
    bars.StreamedFeatureTable(_get_spark(), output).start(
        stream_df, interval
    ).awaitTermination()


def _stream_forecasts(
    inbox: str, models: str, output: str, interval: str | None, folds: int
) -> None:
    """Incrementally update each ticker's forecast from incoming bars."""
    job = bars.LiveForecasts(_get_spark(), output, _load_ensemble(models, folds))
    job.start(
        feeds.read_feed(_get_spark(), inbox, schemas.DAILY_BARS_SCHEMA), interval
    ).awaitTermination()


def _query(name: str, data: str, output: str) -> None:
    """Run a predefined query over a folder of input tables and write the result as Parquet."""
    parquet.write(discover_queries()[name](_get_spark(), data), output)


def _list_queries() -> None:
    """List the predefined queries and their descriptions."""
    sys.stdout.write(
        "".join(
            f"{name}: {query.__doc__}\n" for name, query in discover_queries().items()
        )
    )


_COMMANDS: dict[str, Callable[..., None]] = {
    "fetch": _fetch,
    "clean": _clean,
    "ingest": _ingest,
    "merge": _merge,
    "train": _train,
    "train-history": _train_history,
    "train-features": _train_features,
    "refit": _refit,
    "score": _score,
    "forecast": _forecast,
    "track-record": _track_record,
    "stream-quotes": _stream_quotes,
    "stream-folder": _stream_folder,
    "stream-features": _stream_features,
    "stream-forecasts": _stream_forecasts,
    "query": _query,
    "list": _list_queries,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        _COMMANDS[options.pop("job")](**options)
    except (BarmillError, OSError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its handler's signature."""
    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job, help=handler.__doc__, description=handler.__doc__
        )
        for name in inspect.signature(handler).parameters:
            flag = f"--{name.replace('_', '-')}"
            option = _OPTIONS[name]
            subparser.add_argument(flag, required="default" not in option, **option)
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_ensemble(models: str, folds: int) -> Ensemble:
    return ModelFolder(_get_spark(), models).load(list_member_names(n_folds=folds))


def _read_tickers(path: str) -> DataFrame:
    file_format = "text" if path.endswith(".txt") else "parquet"
    return (
        _get_spark()
        .read.load(path, file_format, schemas.TICKER_UNIVERSE_SCHEMA)
        .filter("ticker <> ''")
    )


def _read_responses_and_tickers(
    responses: str, tickers: str
) -> tuple[DataFrame, DataFrame]:
    file_format = "json" if responses.endswith((".json", ".jsonl")) else "parquet"
    responses_df = _get_spark().read.load(
        responses, file_format, schemas.QUOTE_RESPONSES_SCHEMA, mode="FAILFAST"
    )
    return responses_df, _read_tickers(tickers)
