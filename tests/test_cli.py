"""End-to-end CLI tests, from synthetic quote responses to forecasts."""

from __future__ import annotations

import json

from barmill.cli import main
from barmill.plans.history import open_history_table
from barmill.sources.models import ModelFolder
from barmill.streaming.quotes import QuoteIngestJob
from tests import market
from tests.compare import assert_same_rows, run_sql


def options(**kwargs):
    return [f"--{name.replace('_', '-')}={value}" for name, value in kwargs.items()]


def test_ingest_train_and_forecast(spark, tmp_path, caplog):
    lines = []
    for response_id, ticker in enumerate(["AAA3", "BBB4"]):
        bars = market.random_walk(ticker, 90)
        body = market.body(*[market.element(n, bar[5]) for n, bar in enumerate(bars)])
        record = {
            "response_id": response_id,
            "ticker": ticker,
            "status_code": 200,
            "body": body,
        }
        lines.append(
            json.dumps({**record, "fetched_at": "2019-03-11T21:00:00Z", "attempt": 1})
        )
    (tmp_path / "responses.jsonl").write_text("\n".join(lines))
    (tmp_path / "tickers.txt").write_text("AAA3\nBBB4\n\nCCC3\n")
    raw_dir = tmp_path / "raw"
    models_dir = tmp_path / "models"
    fetch_args = options(
        responses=tmp_path / "responses.jsonl", tickers=tmp_path / "tickers.txt"
    )
    fetch_args += options(raw=raw_dir, logs=tmp_path / "logs")
    train_cmd = [
        "train",
        *options(raw=raw_dir, processed=tmp_path / "processed", models=models_dir),
    ]
    forecast_cmd = [
        "forecast",
        *fetch_args,
        *options(models=models_dir, output=tmp_path / "forecasts"),
    ]

    assert (
        main(
            ["ingest", *fetch_args, *options(output=tmp_path / "combined"), "--strict"]
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "combined"), header=True).count() == 180
    assert main(train_cmd) == main(forecast_cmd) == 1
    assert main([*train_cmd, *options(skip_days=0, valid_days=10, folds=2)]) == 0
    assert (
        main(forecast_cmd) == 1
        and "missing ensemble members: long_fold2" in caplog.text
    )
    assert main([*forecast_cmd, "--folds=2"]) == 0
    forecasts_df = spark.read.parquet(str(tmp_path / "forecasts")).dropna()
    assert sorted(row.ticker for row in forecasts_df.collect()) == ["AAA3", "BBB4"]

    common_args = options(
        features=tmp_path / "processed" / "features", models=models_dir, folds=2
    )
    assert (
        main(["train-features", *common_args, *options(skip_days=0, valid_days=10)])
        == 0
    )
    refit_args = options(skip_days=1, valid_days=9, profile="slow", fold=1)
    assert main(["refit", *common_args, *refit_args]) == 0
    assert main(["score", *common_args, *options(output=tmp_path / "scores")]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "scores")).dropna(subset="prediction").count()
        == 82
    )


def test_merged_history_matches_upsert_query_and_supports_training(
    spark, dirty_dir, tmp_path
):
    tables = {
        "archive": "daily_bars",
        "responses": "quote_responses",
        "tickers": "ticker_universe",
    }
    source_args = options(
        **{option: f"{dirty_dir}/{name}.parquet" for option, name in tables.items()}
    )
    history_path = str(tmp_path / "merged")
    query_path = str(tmp_path / "queried")
    assert main(["merge", *source_args, *options(history=history_path)]) == 0
    assert (
        main(
            [
                "query",
                *options(name="bar_history_upsert", data=dirty_dir, output=query_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        open_history_table(spark, history_path).read(), spark.read.parquet(query_path)
    )
    path_args = options(
        history=history_path,
        processed=tmp_path / "processed",
        models=tmp_path / "models",
    )
    assert main(["train-history", *path_args, "--folds=2"]) == 0
    assert (
        len(ModelFolder(spark, str(tmp_path / "models")).load(required=[]).members) == 6
    )
