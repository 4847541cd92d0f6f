"""Synthetic input tables with frequent nulls, ties, duplicates and boundary values.

Values are sampled from small pools, so key collisions and timestamp ties are far more common than
in real data. All tickers, IDs and corrupted cells are invented for the tests.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from candlewick.schemas import BAR, MEASURES

SYMBOLS = [
    "QORVU-USD",
    "QORVU-USD",
    "qorvu-usd",
    " QORVU-USD",
    "ÉLM-EUR",
    "élm-eur",
    "ZED-USD",
    "",
]
TICKERS = ["QORVU-USD", "\tqorvu-usd\n", "élm-eur ", "ZED-USD", "UNLISTED"]
EDGE_DAYS = [
    date(2024, 6, 25) + timedelta(days) for days in (0, 4, 5, 6, 364, 365, 370, 371)
]
DAYS = EDGE_DAYS + [date(2025, 2, 10) + timedelta(days) for days in range(70)]
RUN_DATES = [date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1)]
# The first timestamp falls in the daylight saving time gap in America/New_York.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1, 1, 15, 0, 120000),
    datetime(2025, 4, 15),
    datetime(2025, 4, 15, microsecond=1),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 1, 15),
]
EDGE_CASE_NUMBERS = ["0", "-1.5", "0.00000001", "0.1", "0.1", "123456.12345678"]
CELLS = [
    None,
    "",
    " ",
    "7",
    " 2.5\t",
    "1e3",
    "0.123456785",
    "-4E-2",
    "NaN",
    "inf",
    "1,5",
    "4e33",
]
COLUMN_HEADERS = ["Open", " HIGH", "low ", "Close", "Adj Close", "Volume"]
SESSION_IDS = [None, "", " ", "S1", *(f"s{number}" for number in range(40))]
CHANNELS = [None, "", "ads", "Ads", "web", "紹介"]
VERDICTS = [None, "", "unsure", "robot", "Robot", "human", "human"]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    downloads = [_random_download(random, download_id) for download_id in range(60)]
    batches = [_random_batch_row(random, row_id) for row_id in range(300)]
    edits = [
        {
            **_random_scd_version(random),
            "change_type": random.choice(["insert", "update", "delete", "UPDATE"]),
        }
        for _ in range(90)
    ]
    return {
        "ticker_lists": list(
            enumerate([None, "", " ,,", ",".join(TICKERS[:4]), "zed-usd,NEW"])
        ),
        "feed_downloads": downloads,
        "feed_rows": [
            line
            for download_id in range(3, 63)
            for line in _random_download_lines(random, download_id)
        ],
        "price_files": [
            (file_id, random.choice(RUN_DATES), _random_csv_body(random))
            for file_id in range(50)
        ],
        "price_batches": _add_duplicates(random, batches),
        "raw_prices": _add_duplicates(
            random, [_random_bar(random, DAYS) for _ in range(500)]
        ),
        "price_history": _add_duplicates(
            random, [_random_scd_version(random) for _ in range(300)]
        ),
        "history_edits": _add_duplicates(
            random, [*edits, {"change_type": "insert", "scd_id": "x"}]
        ),
        "user_session_channel": _add_duplicates(
            random, [_random_session_channel(random) for _ in range(70)]
        ),
        "session_timestamp": _add_duplicates(
            random, [_random_event(random) for _ in range(250)]
        ),
        "audit_events": [_random_event(random) for _ in range(60)],
        "session_reviews": [
            (
                review_id,
                random.choice(SESSION_IDS),
                RUN_DATES[0],
                random.choice(VERDICTS),
            )
            for review_id in range(90)
        ],
    }


def _add_duplicates(random: Random, rows: list) -> list:
    rows = rows + random.choices(rows, k=len(rows) // 8) + [rows[0]] * 60
    random.shuffle(rows)
    return rows


def _random_measure(random: Random) -> Decimal | None:
    if random.random() < 0.15:
        return None
    typical_values = [f"{random.uniform(1, 9):.8f}" for _ in range(9)]
    return Decimal(random.choice([*EDGE_CASE_NUMBERS, *typical_values]))


def _random_bar(random: Random, dates: list[date]) -> dict:
    return {
        "symbol": random.choice(SYMBOLS),
        "price_date": random.choice(dates),
        **{measure: random.choice([None, *[Decimal(1)] * 12]) for measure in MEASURES},
        "close": random.choice([Decimal(1), _random_measure(random)]),
        "ingested_at": random.choice([None, *TIMES]),
    }


def _random_batch_row(random: Random, row_id: int) -> dict:
    row = {
        "row_id": row_id,
        "run_date": random.choice(RUN_DATES),
        **_random_bar(random, DAYS[:16]),
    }
    if row["run_date"] == RUN_DATES[1] and random.random() < 0.1:
        row[random.choice(["symbol", "price_date"])] = None
    return row


def _random_scd_version(random: Random) -> dict:
    return {
        **_random_bar(random, DAYS[:16]),
        "valid_from": random.choice([None, *TIMES[:4], *TIMES]),
        "valid_to": random.choice([None, None, None, *TIMES]),
        "scd_id": f"v{random.randrange(400)}",
    }


def _random_download(random: Random, download_id: int) -> dict:
    ticker = random.choice(TICKERS)
    headers = [
        header
        for header in [*COLUMN_HEADERS, "close", "Extra"]
        if random.random() < 0.93
    ]
    random.shuffle(headers)
    ticker_row = [ticker.strip().upper()] * len(headers)
    return {
        "download_id": download_id,
        "ticker": ticker,
        "run_date": random.choice(RUN_DATES[1:]),
        "fetched_at": random.choice(TIMES),
        "error_text": random.choice([*[None] * 12, "", "timed out"]),
        "header_top": random.choice(
            [
                None,
                ticker_row,
                ticker_row[1:],
                ["OTHER", *ticker_row],
                [None],
                ["OTHER"] * 8,
            ]
        ),
        "header_names": random.choice([*[headers] * 10, [None, *headers], None]),
    }


def _random_date_string(random: Random) -> str | None:
    if random.random() < 0.06:
        return random.choice([None, None, "", " ", "2025-02-30", "soon"])
    return random.choice(["{}", " {} ", "{}T23:00:00-05:00"]).format(
        random.choice(DAYS[:16])
    )


def _random_download_lines(random: Random, download_id: int) -> list[tuple]:
    def random_cells() -> list | None:
        if random.random() >= 0.9:
            return None
        return random.choices(CELLS, k=random.choice([3, 9, 9, 9]))

    return [
        (download_id, line_no, _random_date_string(random), random_cells())
        for line_no in range(1, 9)
    ]


def _random_csv_body(random: Random) -> str | None:
    if random.random() < 0.1:
        return random.choice([None, "", "\n"])
    columns = [
        name for name in [*BAR.names, "close", "remark"] if random.random() < 0.95
    ]
    random.shuffle(columns)
    timestamps = [
        "",
        "early",
        "2025-06-29",
        "2025-03-09 02:30:00",
        "2025-06-29T20:15:00.5-05:30",
    ]
    buffer = io.StringIO()
    line_ending = random.choice(["\n", "\r\n", "\n\n"])
    writer = csv.writer(
        buffer, lineterminator=line_ending, quoting=random.choice([0, csv.QUOTE_ALL])
    )
    writer.writerow(
        random.choice([name.upper(), f" {name.title()} "]) for name in columns
    )
    for _ in range(random.randrange(7)):
        overrides = {
            "symbol": random.choice([*SYMBOLS[:-1] * 3, "", 'A "B", C']),
            "price_date": _random_date_string(random),
            "ingested_at": random.choice(timestamps),
        }
        fields = [
            overrides[name] if name in overrides else random.choice(CELLS)
            for name in columns
        ]
        writer.writerow(random.choice([*[fields] * 8, fields[:-1], [*fields, "more"]]))
    return buffer.getvalue()


def _random_session_channel(random: Random) -> tuple:
    user_id = random.choice([None, None, *range(-3, 25)])
    return user_id, random.choice(SESSION_IDS), random.choice(CHANNELS)


def _random_event(random: Random) -> tuple:
    session_id = random.choice(SESSION_IDS)
    start_times = [
        datetime(2025, 3, 8, 23),
        datetime(2025, 4, 20, 22),
        datetime(2025, 5, 31, 22),
    ]
    base_time = start_times[
        (SESSION_IDS.index(session_id) + (random.random() < 0.05)) % 3
    ]
    ts = base_time + timedelta(
        minutes=30 * random.randrange(9), microseconds=random.choice([0, 0, 1])
    )
    return session_id, random.choice([*[ts] * 9, None]) if session_id != "s7" else None
