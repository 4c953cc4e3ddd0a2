"""Small landing tables for tests. All tickers, accounts, prices and corrupt bytes are synthetic."""

import datetime as dt
import math
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INF = math.nan, math.inf
RUN_DATE = dt.date(2018, 10, 31)
TEXT = pa.string()
PRICE = pa.float64()
DATE = pa.date32()
WIRE_TICK_TYPE = pa.struct({"time_ms": pa.int32(), "sym": pa.binary(), "price": PRICE})
TABLE_SCHEMAS = {
    "instruments": {"ticker": TEXT}
    | dict.fromkeys(["is_loaded", "in_universe", "is_traded"], pa.bool_()),
    "daily_bars": {"ticker": TEXT, "bar_date": TEXT}
    | dict.fromkeys(["px_open", "px_high", "px_low", "px_close"], PRICE)
    | {"volume": pa.int64(), "received_on": DATE},
    "open_quotes": {"quote_id": pa.int64(), "run_date": DATE, "ticker": TEXT}
    | {"bar_date": TEXT, "px_open": PRICE},
    "account_positions": {"account_id": pa.int64(), "ticker": TEXT, "sec_type": TEXT}
    | {"shares": PRICE, "avg_cost": PRICE, "reported_at": pa.timestamp("us")},
    "trade_ticks": {"tick_id": pa.int64(), "session_date": DATE, "time_ms": pa.int32()}
    | {"sym": TEXT, "price": PRICE},
    "feed_messages": {"msg_id": pa.int64(), "session_date": DATE, "msg_type": TEXT}
    | {"item_count": pa.int32(), "tag": TEXT, "table_name": TEXT}
    | {"ticks": pa.list_(WIRE_TICK_TYPE), "error_text": TEXT},
    "subscriptions": {"subscriber_id": pa.int64(), "table_name": TEXT, "sym": TEXT},
    "field_list": {"field_name": TEXT},
}

# The last two tickers have identical prices and sort in opposite order by code point and in UTF-16.
FUNDS = [
    "ZQALU",
    "ZQBEN",
    "zqalu",
    "A/B C",
    "",
    "FLAT",
    "LATE",
    "ZERO",
    "Ａ",
    "\U0001d400",
]
SYMBOLS = [*FUNDS, "VIX", "VIX", "ZQDIM", "ZQGÖM", "ZQGÖM", " ZQALU", "*", None]


def write_landing_tables(
    folder: Path, subfolder: str = "", **tables: Sequence[tuple]
) -> str:
    """Append one Parquet file to each named landing table and return the landing directory."""
    for name, rows in tables.items():
        table_dir, schema = folder / f"{name}.parquet" / subfolder, TABLE_SCHEMAS[name]
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, folder / "draft")
        (folder / "draft").rename(
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def at(time_str: str, day: dt.date = RUN_DATE) -> dt.datetime:
    """Combine an ISO time string and a date into an exchange-local datetime."""
    return dt.datetime.combine(day, dt.time.fromisoformat(time_str))


def tick(
    tick_id: int, time_str: str, sym: str | None, price: float | None, day=RUN_DATE
) -> tuple:
    """Build a `trade_ticks` row."""
    return (tick_id, day, _time_ms(time_str), sym, price)


def update(msg_id: int, *trades: tuple[str, str | None, float]) -> tuple:
    """Build a well-formed `feed_messages` row from (time, symbol, price) tuples."""
    batch = [
        (_time_ms(time_str), sym and sym.encode(), price)
        for time_str, sym, price in trades
    ]
    return (msg_id, RUN_DATE, "ASYNC", 3, "upd", "trade", batch, None)


def daily_bar(ticker: str, day: dt.date, price: float) -> tuple:
    """Build a `daily_bars` row received on its bar date, with identical OHLC prices."""
    return (ticker, day.isoformat(), price, price, price, price, 1, day)


def position(account_id: int, ticker: str | None, shares: float) -> tuple:
    """Build an `account_positions` row for a stock, reported at noon on the run date."""
    return (account_id, ticker, "STK", shares, None, at("12:00"))


def weekdays(count: int, last: dt.date = dt.date(2018, 10, 30)) -> list[dt.date]:
    """Return the latest `count` weekdays on or before `last`, in ascending order."""
    days = (last - dt.timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def typed_bars(
    spark: SparkSession, **series: Sequence[float | tuple | None]
) -> DataFrame:
    """Build bars on consecutive weekdays from closes or (open, close) pairs; None omits a bar."""
    rows = []
    for ticker, prices in series.items():
        for day, price in zip(weekdays(len(prices)), prices):
            if price is not None:
                pair = price if isinstance(price, tuple) else (price, price)
                px_open, px_close = (
                    None if value is None else float(value) for value in pair
                )
                rows.append((ticker, day, px_open, None, None, px_close))
    schema = (
        "ticker string, date date, open double, high double, low double, close double"
    )
    return spark.createDataFrame(rows, schema)


def get_ticker_series(df: DataFrame, column: str, ticker: str) -> list:
    """Return a column's values for one ticker, ordered by date."""
    return [
        row[column] for row in df.filter(df.ticker == ticker).orderBy("date").collect()
    ]


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def generate_edge_case_market() -> dict[str, list[tuple]]:
    """Generate rows for all eight tables, covering the edge cases their schemas allow."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    universe = [
        (ticker, True, True, ticker != "zqalu") for ticker in [*FUNDS, "NO BARS", "NEW"]
    ]
    other_instruments = [("VIX", True, False, False), ("UNLOADED", False, True, True)]
    subscriptions = [
        (rng.randrange(-2, 9), "trade", rng.choice(SYMBOLS[:-2])) for _ in range(30)
    ]
    edge_case_subscriptions = [
        (1, "trade", "*"),
        (1, "trade", "*"),
        (20, "quote", "*"),
        (21, "trade", None),
    ]
    fields = [None, "", " ", "%", " Mov_Avg_10 ", "x_l", "x_l", "OPEN", "\tlow", "HİGH"]
    return {
        "instruments": universe + other_instruments,
        "daily_bars": _generate_bars(rng),
        "open_quotes": _generate_quotes(rng),
        "account_positions": _generate_positions(rng, ticks),
        "trade_ticks": ticks,
        "feed_messages": _generate_messages(rng, ticks),
        "subscriptions": subscriptions
        + edge_case_subscriptions
        + [(22, None, "ZQALU")],
        "field_list": [(name,) for name in fields],
    }


def _time_ms(time_str: str) -> int:
    return (at(time_str) - at("00:00")) // dt.timedelta(milliseconds=1)


def _generate_bars(rng: random.Random) -> list[tuple]:
    days, rows = weekdays(400), []
    holiday = days[120]
    for ticker in [*FUNDS, "VIX", "UNLOADED", "UNLISTED"]:
        price_rng = random.Random(min(ticker, "Ａ"))
        px_close = 15.0 if ticker == "VIX" else 50.0
        for i, day in enumerate(days):
            px_open = round(px_close * price_rng.gauss(1, 0.004), 2)
            if ticker != "FLAT" and day != holiday:
                px_close = round(
                    px_open * price_rng.gauss(1, 0.03 if ticker == "VIX" else 0.01), 2
                )
            prices = [
                px_open,
                max(px_open, px_close) + 0.25,
                min(px_open, px_close) - 0.25,
                px_close,
            ]
            if ticker == "ZERO" and 10 <= i < 18:
                prices[3] = [0.0, None, 0.0, -3.0, NAN, INF, 100 * px_close, -INF][
                    i - 10
                ]
            if ticker == "ZERO" and i == 30:
                prices[1:3] = prices[2], prices[1]
            is_missing = {
                "LATE": i < 60,
                "A/B C": i in (40, 41, 398),
                "UNLISTED": i > 350,
            }
            if not is_missing.get(ticker):
                date_format = rng.choice(["%Y%m%d"] * 9 + ["%Y-%m-%d", " %Y/%m/%d\n"])
                rows.append((ticker, day.strftime(date_format), *prices, 100, day))

    late_arrival_date = dt.date(2018, 10, 26)
    rows += [row for row in rows if row[0] == "ZQALU"]
    rows += [("ZQBEN", "20180702", 40.0, None, None, 41.5, 1, late_arrival_date)]
    rows += [
        ("NEW", days[5].strftime("%Y%m%d"), 9.0, 9.0, 9.0, 9.0, 1, late_arrival_date)
    ]
    rows += [("UNLISTED", "20180630", 5.0, None, None, None, 1, late_arrival_date)]
    rows += [("ZQBEN", "20180701", None, NAN, None, None, None, late_arrival_date)]
    invalid_dates = [
        None,
        "",
        "20180230",
        "2018103",
        "201810300",
        "00000101",
        "２０１８１０３０",
        "n/a",
    ]
    rows += [
        ("ZQBEN", text, 1.0, 1.0, 2.0, 1.0, 1, late_arrival_date)
        for text in invalid_dates
    ]
    rng.shuffle(rows)
    return rows


def _generate_quotes(rng: random.Random) -> list[tuple]:
    rows = [(RUN_DATE, "VIX", "20181031", 19.5), (RUN_DATE, "ZQBEN", "20181030", 44.0)]
    for run_date in (dt.date(2018, 10, 26), RUN_DATE):
        bar_date = run_date.strftime("%Y%m%d")
        rows += [(run_date, "VIX", None, NAN), (run_date, "FLAT", bar_date, INF)]
        tickers = [*FUNDS, "VIX", "UNLOADED"]
        rows += [
            (run_date, ticker, bar_date, round(rng.uniform(40, 60), 2))
            for ticker in tickers
        ]
    rows += [(dt.date(2018, 10, 27), "ZQALU", "20181026", 50.0)]
    return [(i - 3, *row) for i, row in enumerate(rows)]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    sessions = [
        dt.date(2018, 3, 11),
        dt.date(2018, 10, 29),
        dt.date(2018, 10, 30),
        RUN_DATE,
    ]
    trading_boundaries = [
        34_199_999,
        34_200_000,
        34_500_000,
        34_800_001,
        36_000_000,
        57_599_999,
        57_600_000,
    ]
    edge_case_times = [*trading_boundaries, -1, 0, 9_000_000, 86_400_000, 90_000_000]
    rows = []
    for i in range(4000):
        time_ms = (
            rng.choice(edge_case_times)
            if rng.random() < 0.2
            else rng.randrange(28_800_000, 61_200_000)
        )
        price = round(rng.uniform(48, 52), 2)
        if rng.random() < 0.08:
            price = rng.choice(
                [None, NAN, INF, -INF, 0.0, -1.0, 10 * price, price / 10]
            )
        sym = "ZQALU" if rng.random() < 0.35 else rng.choice(SYMBOLS)
        rows.append(((i - 50) ** 5, rng.choice(sessions), time_ms, sym, price))
    rows += rng.sample(rows, 300) + [(2**62, RUN_DATE, 40_000_000, "ZQBEN", 99.0)] * 500
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = [(dt.date(2018, 3, 11), None, None, None, None, None, "made-up error reply")]
    for session in (dt.date(2018, 10, 30), RUN_DATE):
        unique_ticks = {tick[0]: tick for tick in ticks if tick[1] == session}.values()
        wire_ticks = [
            (ms, None if sym is None else sym.encode(), price)
            for _, _, ms, sym, price in unique_ticks
        ]
        invalid_utf8_ticks = [
            (1, b"\xff\xfe", 1.0),
            (2, b"\xed\xa0\x80", 1.0),
            (3, b"ZQBEN\xc3", 1.0),
        ]
        wire_ticks += [
            None,
            (None, b"ZQBEN", 2.0),
            (None, None, None),
            *invalid_utf8_ticks,
        ]
        batches = [
            wire_ticks[start : start + 7] for start in range(7, len(wire_ticks), 7)
        ]
        for batch in [*batches, batches[0], [], None]:
            msg_type = rng.choice(["ASYNC"] * 8 + ["SYNC", None])
            rows.append(
                (session, msg_type, 3, "upd", rng.choice(["trade", None]), batch, None)
            )
        invalid_headers = [
            (3, "UPD"),
            (3, "upd "),
            (3, None),
            (2, "upd"),
            (None, "upd"),
        ]
        rows += [
            (session, "ASYNC", *header, "trade", batches[1], None)
            for header in invalid_headers
        ]
    rng.shuffle(rows)
    return [(msg_id, *row) for msg_id, row in enumerate(rows)]


def _generate_positions(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(300):
        _, session, time_ms, sym, _ = rng.choice(ticks)
        offset = dt.timedelta(
            milliseconds=time_ms, microseconds=rng.choice([-1, 0, 1, 10**10])
        )
        reported_at = dt.datetime.combine(session, dt.time()) + offset
        shares = rng.choice(
            [100.0, -100.0, 2500.0, 0.5, -700.0] * 3 + [0.0, -0.0, None, NAN, INF]
        )
        account_id = rng.choice([1] * 10 + list(range(2, 30)))
        ticker = rng.choice([sym] * 9 + ["NO BARS"])
        sec_type = rng.choice(["STK"] * 8 + ["stk", None])
        rows.append((account_id, ticker, sec_type, shares, NAN, reported_at))
    offsetting_rows = [
        (99, "ZQALU", "STK", shares, None, dt.datetime(1969, 1, 1))
        for shares in (5.0, -5.0)
    ]
    return rows + rows[:20] + offsetting_rows
