"""Small, seeded input tables that cover edge cases and malformed rows.

All data is synthetic, including the deliberately corrupted JSON and CSV. Prices move in coarse
steps, so that ties with the moving average are common, and one skewed ticker holds over a third of
the rows.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import HALF_HOUR, epoch_seconds

START = datetime(2025, 9, 15)
DAYS = 20
SKEWED_TICKER = "BUSY3"
IDENTICAL_SERIES_TICKERS = ["TWIN1", "TWIN2", "TWIN3", "TWIN4"]
EDGE_CASE_TICKERS = [
    "",
    " PAD3 ",
    "busy3",
    'A,"B"',
    "LINE\r\nBREAK",
    "AÇÃO3",
    "Ａ",
    "\U0001d400",
    "null",
]
TICKERS = [
    SKEWED_TICKER,
    "FLAT3",
    "DEAR3",
    "PENNY3",
    *IDENTICAL_SERIES_TICKERS,
    *EDGE_CASE_TICKERS,
]
INVALID_PRICES = [None, math.nan, math.inf, -math.inf]

MALFORMED_BODIES = [
    None,
    "",
    "  \n",
    "null",
    "42",
    '"text"',
    "{}",
    "<html>pause</html>",
    '{"historicalData":[',
    '{"historicalData":[]}',
    '{"historicalData":null}',
    '{"historicalData":"[]"}',
    '{"historicalData":{"date":1,"close":2}}',
    '{"HistoricalData":[{"date":1,"close":2}]}',
    '{"results":[{"historicalData":[{"date":1,"close":2}]}]}',
    '[{"historicalData":[{"date":1,"close":2}]}]',
    '{"historicalData":[{"date":1,"close":2}]} trailing',
    '{"historicalData":[{"date":1,"close":null}]}',
]
MALFORMED_ELEMENTS = [None, 7, "x", [1], {}, '{"date":5,"close":5}']
MALFORMED_FIELDS = [
    {"date": None},
    {"date": 1758000000000},
    {"date": -1},
    {"date": 1758000000.0},
    {"date": "1758000000"},
    {"date": 0},
    {"date": 253402300799},
    {"close": "-"},
    {"close": "12.5"},
    {"close": None},
    {"open": True},
    {"high": {"value": [1]}},
    {"volume": 500.9},
    {"volume": "500"},
    {"volume": 1e30},
    {"note": 'ação "quoted" \\'},
]
MALFORMED_LINES = [
    "",
    "   ",
    "time,open,high,low,close,volume",
    "<html>",
    "2025-02-30 10:00:00,1,1,1,1,1",
    "2025-09-20 24:00:00,1,1,1,1,1",
    "2025-09-20 10:00:60,1,1,1,1,1",
    "2025-9-20 10:00:00,1,1,1,1,1",
    "2025-09-20 10:00:00Z,1,1,1,1,1",
    "2025-09-20 10:00:00,1,1,1,1",
    "2025-09-20 10:00:00,1,1,1,1,1,",
    "2025-09-20 10:00:00,1,1,1,NaN,1",
    "2025-09-20 10:00:00,1,1,1,1e999,1",
    "2025-09-20 10:00:00,1,1,1,1d,1",
    "2025-09-20 10:00:00,1,1,1,\t1,1",
    " 2025-09-20T10:00:07 , n/d ,,Infinity, +.5e1 , 500.9 ",
    "2025-09-28 03:00:00,0x10,1.,-2,7,1e30",
    "1582-10-10 00:00:00,1,1,1,3,-7.9",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    run_times = [
        START + timedelta(days=12, hours=5 * n, seconds=n % 3) for n in range(12)
    ]
    return {
        "bars": _generate_bars(rng),
        "bar_updates": _generate_updates(rng),
        "ticks": _generate_ticks(rng),
        "quote_payloads": _generate_payloads(rng, run_times),
        "bar_files": _generate_bar_files(rng),
        "watchlists": _watchlists(rng),
        "job_runs": _generate_job_runs(run_times),
        "market_sessions": _sessions(),
    }


def _generate_random_walk(rng: Random, ticker: str, length: int) -> list[float]:
    start_price, step_size = {
        "FLAT3": (39.91, 0),
        "DEAR3": (999_000, 7.5),
        "PENNY3": (0.02, 0.01),
    }.get(ticker, (10.0, 0.05))
    net_steps, closes = 0, []
    while len(closes) < length:
        net_steps += (
            rng.choice([-2, -1, -1, 0, 1, 1, 2]) - (net_steps > 4) + (net_steps < -4)
        )
        noise = rng.choice([0] * 20 + [5e-7, 4e-7, 1.5e-6]) if step_size else 0
        repeats = 25 if rng.random() < 0.01 else 1
        closes += [round(start_price + net_steps * step_size + noise, 7)] * repeats
    return closes[:length]


def _generate_dirty_bar(
    rng: Random, ticker: str, bar_time: datetime, close: float
) -> tuple:
    def maybe_corrupt(price: float, probability: float) -> float | None:
        return (
            rng.choice([*INVALID_PRICES, 0.0, -price])
            if rng.random() < probability
            else price
        )

    if rng.random() < 0.03:
        bar_time = rng.choice(
            [
                None,
                datetime(1970, 1, 1),
                bar_time + timedelta(seconds=rng.randrange(1800)),
            ]
        )
    volume = rng.choice([100, 200, 300, 400, None, 0, -5, 10**12])
    ohl = [maybe_corrupt(close + offset, 0.1) for offset in (0.0, 0.02, -0.02)]
    return (
        ticker,
        bar_time,
        *ohl,
        close if ticker == "FLAT3" else maybe_corrupt(close, 0.02),
        volume,
    )


def _generate_bars(rng: Random) -> list[tuple]:
    slots = [START + n * HALF_HOUR for n in range(48 * DAYS)]
    shared_closes = _generate_random_walk(rng, "TWIN", 200)
    bars = [
        ("LONE3", slots[-9], 1.0, 1.0, 1.0, 1.0, 1),
        ("VOID3", slots[-1] + HALF_HOUR, *[None] * 5),
    ]
    for ticker in TICKERS:
        if ticker in IDENTICAL_SERIES_TICKERS:
            offset = 35 * IDENTICAL_SERIES_TICKERS.index(ticker)
            series = list(zip(slots[-200:], shared_closes))[offset : offset + 95]
            bars += [
                (ticker, bar_time, close, close, close, close, 100)
                for bar_time, close in series
            ]
        else:
            length = (
                1100
                if ticker == SKEWED_TICKER
                else rng.choice([2, 19, 20, 21, 60, 120])
            )
            series = zip(
                sorted(rng.choices(slots, k=length)),
                _generate_random_walk(rng, ticker, length),
            )
            bars += [
                _generate_dirty_bar(rng, ticker, bar_time, close)
                for bar_time, close in series
            ]
    bars += [
        _generate_dirty_bar(rng, SKEWED_TICKER, slots[800], close)
        for close in _generate_random_walk(rng, SKEWED_TICKER, 300)
    ]
    rng.shuffle(bars)
    return [(bar_id, *bar) for bar_id, bar in enumerate(bars, -50)]


def _generate_updates(rng: Random) -> list[tuple]:
    updates = []
    for ticker in [*TICKERS[:9], "NEW3"]:
        for i, close in enumerate(
            _generate_random_walk(rng, ticker, 450 if ticker == SKEWED_TICKER else 45)
        ):
            bar_time = START + timedelta(days=DAYS) + i * HALF_HOUR
            received_at = bar_time + rng.choice([1] * 8 + [2, 3, 40]) * HALF_HOUR
            if rng.random() < 0.1:
                bar_time -= rng.choice([1, 2, 5, 60, 200]) * HALF_HOUR
            updates += [
                (received_at, *_generate_dirty_bar(rng, ticker, bar_time, close))
            ] * rng.choice([1] * 9 + [2])
    rng.shuffle(updates)
    return [(update_id, *update) for update_id, update in enumerate(updates)]


def _generate_ticks(rng: Random) -> list[tuple]:
    trades = []
    for ticker in [*TICKERS[:10], "BUSY3F"]:
        length = 1200 if ticker == SKEWED_TICKER else 80
        minute_offsets = sorted(rng.choices(range(0, 4 * 24 * 60, 5), k=length))
        for minute, price in zip(
            minute_offsets, _generate_random_walk(rng, ticker, length)
        ):
            event_time = START + timedelta(
                days=12, minutes=minute, microseconds=rng.choice([0, 0, 0, -1, 1])
            )
            received_at = event_time + timedelta(
                minutes=rng.choice([0] * 8 + [10, 15, 40, 3000, -45])
            )
            if rng.random() < 0.03:
                event_time, price = rng.choice(
                    [(None, price), (event_time, rng.choice([*INVALID_PRICES, 0.0]))]
                )
            trades.append(
                (
                    ticker,
                    event_time,
                    price,
                    rng.choice([100, 200, None, 0, -1]),
                    received_at,
                )
            )
    rng.shuffle(trades)
    ticks = [(seq, *trade) for seq, trade in enumerate(trades, -20)]
    return ticks + rng.choices(ticks, k=150) + ticks[:1] * 300


def _generate_response_body(rng: Random, closes: list[float], start_index: int) -> str:
    elements = []
    for i in range(start_index, start_index + rng.choice([1, 19, 20, 21, 45, 45, 45])):
        close = closes[i] + (0.05 if rng.random() < 0.05 else 0)
        timestamp = epoch_seconds(START + timedelta(days=12) + i * HALF_HOUR)
        bar = {
            "date": timestamp,
            "open": close,
            "high": close,
            "low": close,
            "close": close,
            "volume": 100,
        }
        elements.append(
            bar | rng.choice(MALFORMED_FIELDS) if rng.random() < 0.03 else bar
        )
        if rng.random() < 0.03:
            elements.append(
                rng.choice([bar | {"close": close + 0.1}] * 9 + MALFORMED_ELEMENTS)
            )
    if rng.random() < 0.2:
        elements.reverse()
    payload = {"name": "Mineração", "historicalData": elements}
    return json.dumps(payload, ensure_ascii=False, indent=rng.choice([None, 1]))


def _generate_payloads(rng: Random, run_times: list[datetime]) -> list[tuple]:
    responses = []
    for ticker in [*TICKERS[:4], *EDGE_CASE_TICKERS]:
        closes = _generate_random_walk(rng, ticker, 100)
        for run_index, run_at in enumerate(run_times):
            attempts = (
                90
                if (ticker, run_index) == (SKEWED_TICKER, 2)
                else rng.choice([0, 1, 1, 1, 1, 1, 2, 3])
            )
            for _ in range(attempts):
                is_malformed = rng.random() < 0.2
                body = (
                    rng.choice(MALFORMED_BODIES)
                    if is_malformed
                    else _generate_response_body(rng, closes, 4 * run_index)
                )
                error = rng.choice([None] * 12 + ["HTTP 429", "HTTP 500", ""])
                responses.append(
                    (run_at, ticker, body, "HTTP 429" if run_index == 5 else error)
                )
    responses += [
        (run_times[0], f"BAD{n}", body, None) for n, body in enumerate(MALFORMED_BODIES)
    ]
    rng.shuffle(responses)
    return [(request_id, *response) for request_id, response in enumerate(responses)]


def _generate_bar_files(rng: Random) -> list[tuple]:
    files = [("TWIN1", None), ("TWIN2", ""), ("FILE3", "\n".join(MALFORMED_LINES))]
    for ticker in [
        SKEWED_TICKER,
        SKEWED_TICKER,
        SKEWED_TICKER,
        "FLAT3",
        "FLAT3",
        *EDGE_CASE_TICKERS[:5],
    ]:
        start_index = rng.randrange(600, 700)
        lines = [rng.choice(["", "\ufeff"]) + "time,open,high,low,close,volume"]
        for i, close in enumerate(
            _generate_random_walk(rng, ticker, 250 if ticker == SKEWED_TICKER else 30),
            start_index,
        ):
            bar_time = START + (i - (rng.random() < 0.05)) * HALF_HOUR
            close = round(close + rng.choice([0, 0, 0.005, 0.005001]), 7)
            lines.append(
                f"{bar_time.isoformat(rng.choice(' T'))},{close},{close},{close},{close},100"
            )
            if rng.random() < 0.05:
                lines.append(rng.choice(MALFORMED_LINES))
        files.append(
            (
                ticker,
                rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r"]),
            )
        )
    rng.shuffle(files)
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _watchlists(rng: Random) -> list[tuple]:
    int32_max = 2**31 - 1
    watchlists = [
        (None, None, None),
        ([], 5, 5),
        ([None], 5, 5),
        (IDENTICAL_SERIES_TICKERS[:3] * 2, 0, 5),
        (IDENTICAL_SERIES_TICKERS[1:], 9, -5),
        ([SKEWED_TICKER, "FLAT3"], int32_max, int32_max),
    ]
    for _ in range(30):
        symbols = rng.choices(
            [*TICKERS, *[SKEWED_TICKER] * 8, None, "UNKNOWN3", "VOID3"],
            k=rng.randint(1, 6),
        )
        watchlists.append(
            (
                symbols,
                rng.choice([None, 1, 2, 5, 20, 200]),
                rng.choice([None, 1, 10, 30000]),
            )
        )
    return [
        (watchlist_id, *settings) for watchlist_id, settings in enumerate(watchlists)
    ]


def _generate_job_runs(run_times: list[datetime]) -> list[tuple]:
    start_times = {
        START + timedelta(hours=12 * n, seconds=n % 3) for n in range(-2, 2 * DAYS + 14)
    }
    return [(start, "schedule") for start in sorted({*start_times, *run_times[2:]})]


def _sessions() -> list[tuple]:
    def get_trading_hours(day: date) -> tuple[time, time]:
        return (time(16, 30) if day.day == 29 else time(2), time(20))

    days = [(START + timedelta(days=n)).date() for n in range(DAYS) if n % 7 != 5]
    return [
        (
            day,
            *(
                datetime.combine(day, time_of_day)
                for time_of_day in get_trading_hours(day)
            ),
        )
        for day in days
    ]
