"""Generate a small synthetic market dataset with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Activity
windows span midnight, and much of the text is deliberately corrupted.
"""

import json
import math
from random import Random

from tests import rows
from tests.rows import DAY_MINUTES, at, to_iso_string

SYMBOLS = [
    "AAAUSDT",
    "BBBUSDT",
    "雾USDT",
    "aaausdt",
    "IBM",
    " IBM ",
    "Émile",
    "",
    "_x_",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "1e999",
    "0x10",
    "1d",
    "0",
    "-3",
]
EDGE_CASE_NUMBERS += [" 101.5 ", "1.015e2", "+99.", ".5", "1000"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2026-03-02",
    "2026-13-02T00:00:00Z",
    "2026-03-02T23:59:59",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-03-03T05:44:59.5+05:45",
    "2026-03-02T21:00:00-03:00",
    "2026-03-03T00:00Z",
]
EDGE_CASE_JSON = [
    "",
    "  ",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "{",
    "<html>",
    "{} {}",
    "{'a': 1}",
]
ESCAPED_NOTICE = '{"\\u004eote": 1}'


def generate_dirty_market_data(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    trades = _generate_trade_records(rng)
    quotes = _generate_quote_records(rng)
    return {
        "trade_messages": _generate_messages(rng),
        "quote_responses": _generate_responses(rng),
        "watchlists": [
            {
                "watchlist_id": 1,
                "source": "binance",
                "symbols": " AaaUSDT ,,雾usdt,SILENT",
            },
            {"watchlist_id": 2, "source": "binance", "symbols": "aaausdt, ,ibm,émile"},
            {"watchlist_id": 3, "source": "alphavantage", "symbols": "IBM,ÉMILE"},
            {"watchlist_id": 4, "source": "alphavantage", "symbols": None},
        ],
        "bronze_lines": _lines(rng, trades, quotes),
        "bronze_trades": trades,
        "bronze_quotes": quotes,
        "price_aggregates": _bars(rng),
        "price_lookups": _generate_lookups(rng),
        "check_results": _generate_outcomes(rng),
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_symbol(rng: Random) -> str | None:
    return _maybe_edge_case(rng, rng.choice(["AAAUSDT", "IBM"]), [*SYMBOLS, None], 0.4)


def _random_price(rng: Random) -> str | None:
    return _maybe_edge_case(
        rng, rng.choice(["100", "100.0", "101.25", "99.7", "110"]), EDGE_CASE_NUMBERS
    )


def _random_second(rng: Random) -> float:
    """Return an offset in seconds that falls within seven minutes of midnight on one of two days."""
    midnight = 3600 + rng.choice([0, 0, 86_400])
    return midnight + 12 * rng.randint(-35, 35) + rng.choice([0, 0, 0, 0.001, 0.000001])


def _with_duplicates(rng: Random, values: list) -> list:
    return rng.sample(
        values + rng.choices(values, k=len(values) // 8), len(values) * 9 // 8
    )


def _corrupt_record(rng: Random, record: dict) -> dict:
    return {
        "ingested_at": _maybe_edge_case(
            rng, record["ingested_at"], EDGE_CASE_TIMESTAMPS
        ),
        "source": _maybe_edge_case(
            rng, record["source"], [None, "binance", "alphavantage"]
        ),
        "payload": _maybe_edge_case(rng, record["payload"], [None], 0.02),
    }


def _generate_trade_records(rng: Random) -> list[dict]:
    def make_record() -> dict:
        second = _random_second(rng)
        trade = rows.trade_record(
            _random_symbol(rng),
            _maybe_edge_case(
                rng, rng.randint(1, 250), [None, -5, 0, 2**21, 2**42 + 1, 2**60]
            ),
            _random_price(rng),
            arrival=to_iso_string(
                at(0, second + rng.choice([0, 0, 1, -2, 60, 61, 90_000]))
            ),
            quantity=_maybe_edge_case(
                rng, rng.choice(["1", "0.25", "3"]), EDGE_CASE_NUMBERS
            ),
            trade_time_ms=_maybe_edge_case(
                rng, rows.to_epoch_millis(at(0, second)), [None, 0, -1], 0.04
            ),
            is_buyer_maker=rng.choice([True, False, None]),
        )
        return _corrupt_record(rng, trade)

    return _with_duplicates(rng, [make_record() for _ in range(700)])


def _generate_quote_values(rng: Random) -> dict:
    return {
        "symbol": _random_symbol(rng),
        "price": _random_price(rng),
        "volume": _maybe_edge_case(rng, str(rng.randint(0, 40)), EDGE_CASE_NUMBERS),
        "latest_trading_day": _maybe_edge_case(
            rng, "2026-03-02", [None, "", "2026-03-03"], 0.3
        ),
        "previous_close": _maybe_edge_case(rng, "100", ["100.00", *EDGE_CASE_NUMBERS]),
        "change_percent": rng.choice(["0%", "1.25%", "10", "-0.3%", "0%%", "%", None]),
    }


def _generate_quote_records(rng: Random) -> list[dict]:
    def make_record() -> dict:
        return _corrupt_record(
            rng,
            rows.quote_record(
                second=_random_second(rng), **_generate_quote_values(rng)
            ),
        )

    return _with_duplicates(rng, [make_record() for _ in range(400)])


def _corrupt_json(rng: Random, text: str) -> str:
    """Return the JSON text, occasionally reformatted, truncated, duplicated, wrapped or replaced."""
    reformatted = json.dumps(json.loads(text), indent=1, sort_keys=True)
    truncated = text[: rng.randrange(len(text))]
    edge_cases = [
        reformatted,
        reformatted,
        truncated,
        text + text,
        f" {text} ",
        f"[{text}]",
        rng.choice(EDGE_CASE_JSON),
    ]
    return _maybe_edge_case(rng, text, edge_cases, 0.2)


def _generate_messages(rng: Random) -> list[dict]:
    def make_message(message_id: int) -> dict:
        second = _random_second(rng)
        delay = _maybe_edge_case(rng, 0, [600, 600.001, -600, -601, 90_000], 0.2)
        corrupt_field = {
            rng.choice("estpqTm"): rng.choice([None, "7", 7, 7.5, True, [], {}])
        }
        trade_args = (
            _random_symbol(rng),
            rng.randint(1, 150),
            _random_price(rng),
            second - delay,
        )
        text = _corrupt_json(
            rng,
            rows.trade_frame(*trade_args, **_maybe_edge_case(rng, {}, [corrupt_field])),
        )
        stream_name = rng.choice(["a@trade"] * 6 + ["A@trade", "b@depth", "", None])
        return rows.message(message_id, second, text, rng.randint(1, 3), stream_name)

    return [make_message(message_id) for message_id in rng.sample(range(5000), 900)]


def _generate_responses(rng: Random) -> list[dict]:
    def make_response(response_id: int) -> dict:
        quote = json.loads(rows.quote_body(**_generate_quote_values(rng)))
        edge_cases = [
            {"Note": None, **quote},
            {"Information": "wait"},
            {"note": "", **quote},
        ]
        edge_cases += [
            {"Global Quote": value} for value in ({}, None, [1], "Note", {"Note": "x"})
        ]
        body = _corrupt_json(
            rng, json.dumps(_maybe_edge_case(rng, quote, edge_cases, 0.25))
        )
        return rows.response(
            response_id,
            _random_second(rng),
            _maybe_edge_case(rng, body, [None, ESCAPED_NOTICE], 0.04),
            rng.choice(["IBM", " ibm ", "émile", "UNWATCHED"]),
            poller_id=rng.choice([1, 1, 1, 1, 2]),
            http_status=_maybe_edge_case(rng, 200, [None, 304, 399, 400, 503]),
        )

    return [make_response(response_id) for response_id in rng.sample(range(5000), 300)]


def _lines(rng: Random, trades: list[dict], quotes: list[dict]) -> list[dict]:
    def make_line(source_dir: str, record: dict) -> dict:
        payload = dict(record["payload"] or {})
        payload |= _maybe_edge_case(
            rng, {}, [{"venue": "Praça"}, {"venue": None}, {"Symbol": [1]}]
        )
        payload |= _maybe_edge_case(
            rng, {}, [{"trade_time_ms": "5"}, {"trade_id": 1.5}], 0.05
        )
        payload.pop(_maybe_edge_case(rng, "", ["symbol", "price", "volume"]), None)
        record = record | {
            "payload": _maybe_edge_case(rng, payload, [None, [], "text"], 0.03)
        }
        text = _corrupt_json(rng, json.dumps(record, ensure_ascii=rng.random() < 0.5))
        source_dir = _maybe_edge_case(
            rng, source_dir, ["binance", "alphavantage"], 0.05
        )
        hour_partition = rng.choice(["2026-03-02/23", "2026-03-03/00", "2026-03-03/09"])
        return {
            "file_path": f"{source_dir}/{hour_partition}.jsonl",
            "line": text.replace("\n", " "),
        }

    lines = [make_line("binance", record) for record in trades]
    lines += [make_line("alphavantage", record) for record in quotes]
    return [
        row | {"line_id": line_id}
        for line_id, row in enumerate(_with_duplicates(rng, lines))
    ]


def _bars(rng: Random) -> list[dict]:
    """Generate bars that track one of two market factors, with gaps, jumps and corrupted duplicates."""
    minutes = [
        day * DAY_MINUTES + minute for day in (0, 1, 4) for minute in range(5, 125)
    ]
    factors = [[rng.gauss(0, 0.01) for _ in minutes] for _ in range(2)]
    bars = []
    for index, symbol in enumerate(SYMBOLS):
        price = 100.0
        bar_probability = rng.choice([0.95, 0.7, 0.15])
        for minute, factor_return in zip(minutes, factors[index % 2]):
            price *= math.exp(factor_return + rng.gauss(0, 0.002 * index))
            if rng.random() < bar_probability:
                bars.append(_generate_bar(rng, symbol, minute, price))
    corrupted_bars = [
        bar | {column: rng.choice(edge_values)}
        for column, edge_values in {
            "symbol": [None],
            "window_start": [None],
            "avg_price": [None, 0.0, -5.0, 1000.0],
            "price_volatility": [None, 0.0, 50.0],
            "min_price": [None, 0.0, -5.0],
            "max_price": [None, 0.0],
            "total_volume": [None, -1.0],
            "tick_count": [None, 0, -1, 9],
            "source": [None, "alphavantage", "other"],
        }.items()
        for bar in rng.sample(bars, 12)
    ]
    edge_cases = [
        rows.bar("EDGE", 0, range_pct=10),
        rows.bar("EDGE", 1, 1.0, max_price=1.1),
    ]
    edge_cases += [rows.bar(None, None, range_pct=20), dict.fromkeys(bars[0])]
    return _with_duplicates(rng, bars + corrupted_bars + edge_cases)


def _generate_bar(rng: Random, symbol: str, minute: int, price: float) -> dict:
    return rows.bar(
        symbol,
        minute,
        range_pct=_maybe_edge_case(rng, rng.random(), [12.5, 12.5, 25, 900], 0.05),
        avg_price=price,
        price_volatility=_maybe_edge_case(rng, rng.expovariate(1), [None]),
        total_volume=float(rng.randint(0, 9)),
        tick_count=rng.randint(1, 5),
        source="alphavantage" if "IBM" in symbol else "binance",
    )


def _generate_lookups(rng: Random) -> list[dict]:
    def make_bound():
        minute = rng.choice([0, DAY_MINUTES]) + rng.randint(-10, 130)
        edge_cases = [
            None,
            at(-900 * DAY_MINUTES),
            at(900 * DAY_MINUTES),
            at(60),
            at(59, 30),
        ]
        return _maybe_edge_case(
            rng, at(minute, rng.choice([0, 0, 30])), edge_cases, 0.4
        )

    return [
        {
            "lookup_id": lookup_id,
            "symbol": _random_symbol(rng),
            "start_at": make_bound(),
            "end_at": make_bound(),
        }
        for lookup_id in range(120)
    ]


def _generate_outcomes(rng: Random) -> list[dict]:
    runs = [
        (f"run-{rng.random()}", 15 * rng.randint(0, 30), rng.choice(["dev", "prod"]))
        for _ in range(60)
    ]
    check_results = [
        rows.outcome(
            run_id, minute, rng.choice([0, 0, 1, 7, None]), check_name, dataset
        )
        for run_id, minute, dataset in runs
        for check_name in rng.sample(
            ["unique", "not_null", "price_jump"], rng.randint(2, 3)
        )
    ]
    return _with_duplicates(rng, check_results)
