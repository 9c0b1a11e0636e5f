"""Generators for edge-case input tables that guarantee nothing beyond the data contracts.

All data here is synthetic, including the malformed text and corrupt files.
"""

import gzip
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from lodgewind.quality.loads import LOAD_STEPS
from lodgewind.schemas import LISTING_FEED_TYPES, SCORES, WEATHER_VARIABLES
from tests.builders import (
    SNAPSHOTS,
    make_csv_text,
    make_listing,
    make_listing_file,
    weather,
    make_weather_response,
)

# A typical location, the antimeridian, the pole, the origin, and an out-of-range latitude.
MARKET_CENTRES = {
    1: (-33.93, 18.4),
    2: (-16.8, 180),
    3: (89.9999, 10),
    4: (0, 0),
    -5: (95, 20),
}
IDS = [*range(-5, 150), 0, 2**63 - 1, 2**63 - 2, -(2**63)]
INT_MAX = 2**31 - 1

BAD_DATES = [
    "2025-06-31",
    "2025-7-29",
    " 2025-06-25",
    "2025-06-25\n",
    "0000-01-01",
    "",
    "N/A",
]
FLAGS = ["t", "t", "f", "f", "T", "yes", " t", ""]
RATES = [
    "95%",
    "100%",
    "100.00%",
    "100.01%",
    "0%",
    "007.5%",
    "105%",
    "95",
    "9,5%",
    "N/A",
    "-1%",
]
PRICES = [
    *[
        "$100.00",
        "$100.00",
        "$120.00",
        "$119.99",
        "$80.00",
        "$25.00",
        "$24.99",
        "$400.00",
    ],
    *[
        "400.01",
        "$1,200.5",
        "$0.00",
        "1$2,3",
        "9999999999.99",
        "12345678901",
        "$-50.00",
        " $7",
    ],
    *["$7\n", "1e3", "$1.234", "٣", "on request", "", "N/A"],
]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote", a\\',
    "two\r\nlines\r",
    "N/A",
    "海辺 🏠",
    "-",
    "1:1",
]

LISTING_VALUES = {
    "name": TEXTS,
    "host_id": [7, 7, 7, 7, 7, 0, -1, 2**63 - 1, *range(10, 24)],
    "host_name": TEXTS[:3],
    "host_since": [
        "2016-02-29",
        "2016-02-29",
        "0001-01-01",
        "1582-10-10",
        *BAD_DATES[:3],
    ],
    "host_location": TEXTS[:1],
    "host_response_time": ["within a day", "Within a day", ""],
    "host_response_rate": RATES,
    "host_acceptance_rate": RATES,
    "host_is_superhost": FLAGS,
    "host_listings_count": [0, 1, -3, INT_MAX],
    "neighbourhood_cleansed": [
        *["Ward 1"] * 5,
        *["ward 1"] * 3,
        "Ward 1 ",
        "",
        "Ａ",
        "🏠",
    ],
    "neighbourhood_group_cleansed": ["", "-", "District 1"],
    "property_type": ["Home", "Home", "home", ""],
    "room_type": [*["Entire home/apt"] * 6, "Private room", ""],
    "accommodates": [2, 2, 2, 2, 4, 0, -1],
    "bathrooms_text": ["1 bath", "1.5 shared baths", "...", ""],
    "bedrooms": [1, 0, -7],
    "beds": [1, 0, INT_MAX],
    "price": PRICES,
    "minimum_nights": [1, 30, INT_MAX],
    "maximum_nights": [30, INT_MAX, -INT_MAX - 1],
    "has_availability": FLAGS,
    "availability_365": [0, 365, 366, -1, 120],
    "number_of_reviews": [0, 1, 2, 10, 11, 500, -4, INT_MAX],
    "number_of_reviews_ltm": [0, 1, 12],
    "estimated_occupancy_l365d": [0, 100, 365, 366, -2],
    "estimated_revenue_l365d": [
        *map(Decimal, ("0", "0", "0", "10.5", "-3", "999999999999.99"))
    ],
    **dict.fromkeys(SCORES, [5.0, 5.0, 4.9, 4.85, 4.1, 3.0, 0.0, 10.0, -1.0]),
    "instant_bookable": FLAGS,
    "reviews_per_month": [0.01, 1e-7, 12345678.9],
}
WEATHER_VALUES = {
    "temp_mean_c": [-1.5, 0.0, 9.9, 10.0, 15.0, 20.0, 31.7],
    "temp_max_c": [10.0, 25.3, 40.0],
    "temp_min_c": [7.1],
    "daylight_duration_s": [43000.01, 43000.02, 43000.5],
    "sunshine_duration_s": [0.0, -1.0, 20000.0, 43000.02, 50000.0],
    "precipitation_sum_mm": [0.0, 0.0, 0.0, 0.0, 0.1, 5.0, 20.0, 131.3, -0.1],
    "rain_sum_mm": [0.0, 0.1, 5.5],
    "precipitation_hours": [0.0, 24.0, 25.0, -1.0],
    "wind_max_speed_kmh": [-1.0, 0.0, 15.0, 25.0, 83.3],
    "wind_dominant_direction_deg": [0.0, 10.0, 180.0, 350.0, 360.0, 999.0],
}


def _random_values(rng, choices):
    return {
        name: None if rng.random() < 0.08 else rng.choice(values)
        for name, values in choices.items()
    }


def _random_timestamp(rng):
    """Return a timestamp near a six-hour boundary, in the days around a DST transition."""
    start = datetime(2025, 9, 5) + timedelta(hours=6 * rng.randrange(16))
    return start + timedelta(microseconds=rng.choice([-1, 0, 1, 1_800_000_000]))


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_coordinates(rng, market_id):
    latitude, longitude = MARKET_CENTRES[market_id]
    spread = rng.choice([0, 0.0004, 0.002, 0.002, 0.02])
    latitude += rng.uniform(-spread, spread)
    longitude += rng.uniform(-spread, spread) * (9000 if market_id == 3 else 1)
    longitude -= 360 if longitude > 180 else 0
    return {
        "latitude": round(Decimal(latitude), 6),
        "longitude": round(Decimal(longitude), 6),
    }


def _generate_listings(rng):
    rows = []
    for record_id in rng.sample(range(-100, 5000), 1100):
        listing_id = rng.choice(IDS)
        market_id = [1, 1, 1, 2, 2, 3, 4][listing_id % 7] if rng.random() < 0.93 else -5
        snapshot = rng.choice(
            [day for day in SNAPSHOTS if (market_id, day.month) != (2, 7)]
        )
        scrape_dates = [
            str(snapshot + timedelta(days)) for days in range(-1, 12)
        ] * 4 + BAD_DATES
        coordinates = {
            name: [value] for name, value in _random_coordinates(rng, market_id).items()
        }
        values = _random_values(
            rng, {**LISTING_VALUES, **coordinates, "last_scraped": scrape_dates}
        )
        listing_id = None if rng.random() < 0.05 else listing_id
        values.update(market_id=market_id, landed_at=_random_timestamp(rng))
        rows.append(make_listing(record_id, listing_id, snapshot, **values))
    return rows


def _generate_weather(rng):
    days = [date(2025, 5, 28) + timedelta(offset) for offset in range(128)] + [
        date(2024, 6, 30)
    ]
    rows = []
    for record_id in rng.sample(range(5000), 700):
        values = _random_values(rng, {**WEATHER_VALUES, "day": days})
        rows.append(
            weather(record_id, market_id=rng.choice([1, 1, 1, 2, 2, 3, 99]), **values)
        )
    return rows


def _generate_load_log(rng):
    rows = []
    for entry_id in range(400):
        started_at = _random_timestamp(rng)
        end_times = [
            started_at + timedelta(seconds=s) for s in (-5, 0, 0.000001, 61.5, 30000)
        ]
        rows.append(
            {
                "entry_id": entry_id,
                "run_id": rng.choice(["a", "A"]),
                "market_id": rng.choice([1, 1, 1, 1, 77]),
                "snapshot_date": rng.choice(SNAPSHOTS),
                "step": rng.choice([*LOAD_STEPS, "Load_Fact", "vacuum"]),
                "status": rng.choice([*["ok"] * 12, "failed", "running", "OK"]),
                "started_at": started_at,
                **_random_values(
                    rng,
                    {
                        "ended_at": end_times,
                        "rows_written": [0, 5, 10**12],
                        "message": TEXTS,
                    },
                ),
            }
        )
    return rows


def _generate_listing_files(rng, listings):
    files = []
    for file_id in range(1, 41):
        records = [
            {
                name: "" if row[name] is None else str(row[name])
                for name in LISTING_FEED_TYPES
            }
            for row in rng.sample(listings, rng.choice([0, 1, 30, 60]))
        ]
        header = [*LISTING_FEED_TYPES, "description", "Price"]
        if file_id % 3 == 0:
            rng.shuffle(header)
        text = make_csv_text(records, header, rng.choice(["\n", "\r\n", "\n\n"]))
        faults = {
            1: {"failure": "timeout"},
            2: {"failure": "refused"},
            3: {"http_status": 400},
            4: {"http_status": None},
            5: {"body": None},
            6: {"body": b""},
            7: {"body": gzip.compress(text.encode())[:-9]},
            8: {"body": gzip.compress(text.encode() + b"\xe9")},
            9: {"body": gzip.compress(text.encode() + b'1,"open')},
            10: {"body": gzip.compress(text.replace("beds", "Beds").encode())},
            11: {"body": gzip.compress(b"")},
        }
        source = {
            "market_id": rng.choice([1, 2]),
            "snapshot_date": rng.choice(SNAPSHOTS),
        }
        fetched_at = datetime(2025, 10, rng.choice([8, 9, 10]))
        files.append(
            make_listing_file(
                file_id,
                text,
                fetched_at=fetched_at,
                **source,
                **faults.get(file_id, {}),
            )
        )
    return files


def _generate_weather_responses(rng):
    responses = []
    for response_id in range(1, 21):
        days = [
            None,
            *[str(date(2025, 6, 20) + timedelta(offset)) for offset in range(110)],
        ]
        daily = {"time": rng.choices(days, k=rng.choice([0, 1, 60]))}
        for variable, measure in rng.sample(list(WEATHER_VARIABLES.items()), 9):
            values = [*WEATHER_VALUES[measure] * 4, 7, None, "n/a", "1.5", True]
            daily[variable] = rng.choices(values, k=len(daily["time"]))
        faults = {
            1: {"failure": "connection"},
            2: {"http_status": 500},
            3: {"body": '{"daily": {"time": ["2025-06-31"]}}'},
            4: {"body": '{"daily": {"time": ["2025-06-30"], "snowfall_sum": []}}'},
            5: {"body": "<html>"},
        }
        source = {
            "market_id": rng.choice([1, 2, 8]),
            "fetched_at": _random_timestamp(rng),
        }
        responses.append(
            make_weather_response(
                response_id, daily, **source, **faults.get(response_id, {})
            )
        )
    return responses


def generate_edge_case_tables(seed):
    """Generate all seven input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    listings = _generate_listings(rng)
    markets = [
        {
            "market_id": market_id,
            "market_name": rng.choice(["Twin Town", None]),
            **_random_coordinates(rng, market_id),
            "start_date": date(2025, 6, 1),
            "end_date": date(2025, 5, 1) if market_id == -5 else date(2025, 9, 30),
        }
        for market_id in (2, 3, 4, -5)
    ]
    return {
        "markets": markets,
        "listings_raw": _with_duplicates(rng, listings),
        "weather_raw": _with_duplicates(rng, _generate_weather(rng)),
        "stored_hosts": [{"host_id": host_id} for host_id in (0, 7, 10, 555)],
        "load_log": _with_duplicates(rng, _generate_load_log(rng)),
        "listing_files": _generate_listing_files(rng, listings),
        "weather_responses": _generate_weather_responses(rng),
    }
