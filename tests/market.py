"""Test data builders. All tickers, prices, responses and files are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barmill.boosting.model import Ensemble, BoostedModel, Node
from barmill.operators.features import FEATURE_NAMES
from barmill.schemas import BAR_COLUMNS, MEASURES

FIRST_DAY = datetime(2018, 4, 2, 10)
FETCH_TIME = datetime(2019, 3, 11, 21, tzinfo=UTC)
HEADER = "date,open,high,low,close,volume"

EDGE_CASE_TICKERS = (
    "007",
    "X.Y",
    "A+B C",
    "P%20Q=1",
    "AÇÃO3",
    "abc",
    "ABC",
    ".IDX",
    "_U",
    "E:X",
    "A/B",
)


def day(number: float) -> datetime:
    """Return the bar timestamp ``number`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=number)


def make_series(
    ticker: str, closes: list[float | None], volume: float = 100.0
) -> list[tuple]:
    """Build one bar per day from the given closes. A close of None makes all measures null."""
    return [
        (
            ticker,
            day(n),
            *([None] * 5 if close is None else [float(close)] * 4 + [volume]),
        )
        for n, close in enumerate(closes)
    ]


def random_walk(
    ticker: str, n_bars: int, seed: int = 0, dirt: float = 0.0
) -> list[tuple]:
    """Generate random-walk bars, adding a duplicate or corrupted copy with probability ``dirt``."""
    rng = random.Random(f"{ticker}{seed}")
    close = 50.0
    bars = []
    for n in range(n_bars):
        open_price = close
        close = round(close * math.exp(rng.gauss(0, 0.02)), 2)
        high = max(open_price, close) + 0.25
        low = min(open_price, close) - 0.25
        measures = [open_price, high, low, close, float(rng.randrange(1, 10**6) * 100)]
        if rng.random() < dirt:
            bars.append((ticker, day(n), *measures))
            invalid_value = rng.choice([None, math.nan, math.inf, 0.0, -1.0])
            for index in rng.choice([range(5), [rng.randrange(5)], []]):
                measures[index] = invalid_value
        bars.append((ticker, day(n), *measures))
    return bars


def body(*elements: object) -> str:
    """Build a JSON response body with the given price history elements."""
    return json.dumps({"results": [{"historicalDataPrice": list(elements)}]})


def element(number: int, close: float | None = 10.0) -> dict:
    """Build a price history element with a timestamp close to ``day(number)``."""
    epoch_seconds = int(day(number).replace(tzinfo=UTC).timestamp()) + 3 * 3600
    return {"date": epoch_seconds, **dict.fromkeys(MEASURES, close)}


def make_response(
    number: int, ticker: str, text: str | None, status=200, minute: int = 0
) -> tuple:
    """Build a row of the ``quote_responses`` table."""
    return (
        number,
        ticker,
        FETCH_TIME + timedelta(minutes=minute),
        1 + number % 3,
        status,
        text,
    )


def make_csv_content(bars: list[tuple]) -> str:
    """Serialize bars to CSV with the standard header."""
    lines = [
        ",".join("" if value is None else str(value) for value in bar[1:])
        for bar in bars
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def random_tree(rng: random.Random, depth: int) -> list[Node]:
    """Generate an unbalanced tree with thresholds near typical random-walk feature values."""
    feature_scales = {
        "sma": 50.0,
        "rsi": 50.0,
        "volume_sma": 5e7,
        "volume_ratio": 1.0,
        "vola": 0.02,
    }
    nodes = [Node()]

    def build_subtree(index: int, remaining_depth: int) -> None:
        if not remaining_depth or rng.random() < 0.25:
            nodes[index] = Node(leaf_value=rng.gauss(0, 0.02))
            return
        feature = rng.choice(FEATURE_NAMES)
        right = len(nodes)
        scale = next(
            (
                value
                for prefix, value in feature_scales.items()
                if feature.startswith(prefix)
            ),
            0.01,
        )
        nodes[index] = Node(feature, scale * rng.uniform(0.7, 1.3), right + 1, right)
        nodes.extend([Node(), Node()])
        build_subtree(right, remaining_depth - 1)
        build_subtree(right + 1, remaining_depth - 1)

    build_subtree(0, depth)
    return nodes


def random_ensemble(n_trees: int = 4, depth: int = 3) -> Ensemble:
    """Generate a complete ensemble of 15 random, untrained members."""
    rng = random.Random(7)
    members = [
        BoostedModel(
            profile,
            fold,
            rng.gauss(0, 1e-3),
            [random_tree(rng, depth) for _ in range(n_trees)],
        )
        for profile in ("long", "short", "slow")
        for fold in range(5)
    ]
    return Ensemble(list(FEATURE_NAMES), members)


def write_dirty_market_data(output_dir: Path) -> None:
    """Write all input tables of the dirty test dataset as Parquet files."""
    model_rows = [
        (m.name, m.profile, m.fold, m.base_score, m.trees)
        for m in random_ensemble().members
    ]
    string_type = pa.string()
    double_type = pa.float64()
    timestamp_type = pa.timestamp("us", "UTC")
    node_type = pa.struct(
        zip(
            Node._fields,
            [string_type, double_type, pa.int32(), pa.int32(), double_type],
        )
    )
    bar_fields = dict(
        zip(BAR_COLUMNS, [string_type, pa.timestamp("us"), *[double_type] * 5])
    )

    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        table = pa.table(list(map(list, zip(*rows))), pa.schema(column_types))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=1_000)

    write_table(
        "daily_bars", _make_archive_rows(), **bar_fields, landed_at=timestamp_type
    )
    write_table(
        "eod_files",
        _files(),
        file_name=string_type,
        modified_at=timestamp_type,
        content=string_type,
    )
    write_table(
        "quote_responses",
        _make_responses(),
        response_id=pa.int64(),
        ticker=string_type,
        fetched_at=timestamp_type,
        attempt=pa.int32(),
        status_code=pa.int32(),
        body=string_type,
    )
    universe = [
        *EDGE_CASE_TICKERS,
        "007",
        None,
        "ABC ",
        "ZOVIQ11",
        "FAILS",
        "BROKEN",
        "OLD",
        "NOWHERE",
    ]
    write_table(
        "ticker_universe", [(ticker,) for ticker in universe], ticker=string_type
    )
    write_table(
        "corporate_actions",
        _make_corporate_actions(),
        action_id=pa.int64(),
        ticker=string_type,
        effective_date=pa.date32(),
        split_ratio=double_type,
        announced_at=timestamp_type,
    )
    write_table(
        "saved_models",
        model_rows,
        model_name=string_type,
        profile=string_type,
        fold=pa.int32(),
        base_score=double_type,
        trees=pa.list_(pa.list_(node_type)),
    )


def _make_archive_rows() -> list[tuple]:
    rng = random.Random(1)
    bars = [
        bar
        for ticker in EDGE_CASE_TICKERS
        for bar in random_walk(ticker, 340, dirt=0.006)
    ]
    bars = [bar for bar in bars if rng.random() > 0.02 and bar[1].weekday() < 6]
    for poll in range(4):
        polled_bars = random_walk("ZOVIQ11", 340, seed=poll, dirt=0.002)
        bars += [
            (bar[0], bar[1] + timedelta(minutes=poll // 2), *bar[2:])
            for bar in polled_bars
        ]
    bars += [bars[-1]] * 300
    bars += make_series(
        "HALTED", [None] * 3 + [5, 6, 7] * 20 + [None] * 200 + [21, 10.5] + [None] * 2
    )
    bars += make_series("FLAT", [0.1] * 70, volume=0.0) + make_series(
        "SHORT", [1, 0, 2]
    )
    new_york_dst_gap_time = datetime(2018, 3, 11, 2, 30, 0, 500_000)
    bars += [("UNDATED", None, 1.0, 1.0, 1.0, 1.0, 1e300), ("ABC", *[None] * 6)]
    bars += [("", new_york_dst_gap_time, 1e-7, 0.1 + 0.2, 1.0, 1e7, 2.0**40)]

    def random_landed_at(bar_time: datetime | None) -> datetime:
        delay = timedelta(days=rng.randrange(300) if rng.random() < 0.02 else 0)
        return (bar_time or FIRST_DAY).replace(
            hour=22, minute=0, microsecond=0, tzinfo=UTC
        ) + delay

    rng.shuffle(bars)
    return [(*bar, random_landed_at(bar[1])) for bar in bars]


def _make_corporate_actions() -> list[tuple]:
    rng = random.Random(3)
    ratios = [1.05, 1.1, 1, 2, 0.1, 0, -2, None, math.nan, math.inf]
    dates = [day(number).date() for number in (-5, 0, 62, 63, 150, 400)] + [None]
    actions = [
        (rng.choice(EDGE_CASE_TICKERS), rng.choice(dates), rng.choice(ratios))
        for _ in range(150)
    ]
    actions += [("HALTED", day(100).date(), 1 / 3), ("HALTED ", day(264).date(), 2.0)]
    return [
        (n, *action, FETCH_TIME - timedelta(days=n % 3))
        for n, action in enumerate(actions)
    ]


def _make_responses() -> list[tuple]:
    rng, responses = random.Random(2), []
    for ticker in (*EDGE_CASE_TICKERS[1:], "UNLISTED", *["ZOVIQ11"] * 6):
        for run in range(3):
            days = [n for n in range(285 + run, 343 + run) if rng.random() > 0.02]
            history = [element(n, 10.0 + n % 7 + (rng.random() < 0.02)) for n in days]
            history += rng.sample(
                [{}, 7, None, {"close": "9"}, history[0], element(330, None)], 2
            )
            responses.append(
                (ticker, body(*history), 200, 1440 * run + rng.randrange(2))
            )
    failures = [
        (body(element(1)), 500),
        ("🔒" * 150, 401),
        (None, 403),
        ("slow down", 429),
        (body(element(1)), None),
        (body(element(1))[:-4], 200),
        (body(element(1)) + " and more", 200),
        ('{"results": {}}', 200),
        ('{"results": [null]}', 200),
        (body({}, 1), 200),
        (body({"Close": 1}), 200),
    ]
    responses += [
        ("FAILS", *failure, minute) for minute, failure in enumerate(failures)
    ]
    responses += [
        ("abc", "<html>", 200, 3000),
        ("BROKEN", body(element(3), element(1)), 200, 0),
    ]
    rng.shuffle(responses)
    return [
        make_response(response_id, *response)
        for response_id, response in enumerate(responses)
    ]


def _files() -> list[tuple]:
    contents = {
        f"{ticker}.csv": make_csv_content(
            random_walk(ticker, 345)[270 :: 1 + len(ticker) % 2]
        )
        for ticker in (*EDGE_CASE_TICKERS, "OLD", "ORPHAN")
    }
    contents |= {
        "MIXED.csv": '\ufeff\r\nClose,"No,te",DATE\r\n"1e2","a,""b""",2019-01-02\r\n\r\n100\r\n,,',
        "TWICE.csv": f"{HEADER}\n2019-01-02,1,2,3,4,5\n2019-01-02 00:00:00,1.0,+2,3.,.4e1,5\n",
        "BROKEN.csv": f"{HEADER}\n2019-01-02,1,1,1,1,1\n2019-02-30,1,1,1,1,1\n,NaN\n,,,,,,\n",
        "HEADONLY.csv": HEADER,
        "CUT.csv": make_csv_content(random_walk("CUT", 90)).replace("\n", "\r\n")[:-1],
        "A\N{FULLWIDTH SOLIDUS}B.csv": make_csv_content(make_series("", [1])),
        "NOTHING.csv": "",
        "BLANK.csv": "\n\r\n",
        "PAGE.csv": "<html>\n</html>",
        "DOUBLE.csv": "date,close,Close\n",
        "LOUD.CSV": make_csv_content(make_series("LOUD", [1])),
        "year=2018/ABC.csv": make_csv_content(make_series("ABC", [1])),
    }
    return [
        (name, FETCH_TIME - timedelta(days=30), content)
        for name, content in contents.items()
    ]
