"""Test decoding of weather API responses. The malformed responses are synthetic."""

import json

from lodgewind.sources.downloads import download_outcomes
from lodgewind.sources.weather_responses import decode_weather_responses
from tests.builders import make_input_df, make_weather_response
from tests.compare import assert_rows_equal


def test_malformed_responses_are_rejected_entirely(spark):
    valid_body = '{"daily": {"time": ["2025-06-01"]}}'
    bodies = [
        *[
            "",
            "null",
            "<html>",
            valid_body[:-1],
            f"[{valid_body}]",
            f"{valid_body} x",
            f"{valid_body},{valid_body}",
        ],
        *[f"{valid_body}]", f"{valid_body},1]", f"{valid_body}}}"],
        *[
            valid_body.replace('"', "'"),
            "{}",
            '{"daily": []}',
            '{"daily": {"rain_sum": [1]}}',
        ],
        *[
            json.dumps({"daily": {"time": ["2025-06-01", day]}})
            for day in ("2025-06-31", "2025-6-2", "", 20250602, ["2025-06-02"])
        ],
        *[
            json.dumps({"daily": {"time": ["2025-06-01"], "unknown": value}})
            for value in ([], [1, 2], None, 1, "a", {})
        ],
    ]
    responses = [make_weather_response(n, body=body) for n, body in enumerate(bodies)]
    decoded_df = decode_weather_responses(
        make_input_df(spark, "weather_responses", responses)
    )
    outcomes_df = download_outcomes(decoded_df, ["response_id"]).drop("message")
    assert_rows_equal(outcomes_df, [(n, "error", 0) for n in range(len(bodies))])


def test_only_finite_json_numbers_are_parsed_as_readings(spark):
    readings = {
        **{"7": 7.0, "-1.5E2": -150.0, "0.1": 0.1, "1234567890" * 3: 1.2345678901e29},
        **dict.fromkeys(['"7"', "null", "true", "[1]", '{"a": 1}', "1e999"]),
    }
    days = ", ".join(["null"] * len(readings))
    body = f'{{"daily": {{"rain_sum": [{", ".join(readings)}],\n "time": [{days}]}}}}\n'
    decoded_df = decode_weather_responses(
        make_input_df(spark, "weather_responses", [make_weather_response(1, body=body)])
    )
    assert_rows_equal(
        decoded_df.select("position", "rain_sum_mm", "date", "temp_max_c"),
        [(n, value, None, None) for n, value in enumerate(readings.values())],
    )


def test_invalid_series_element_nulls_only_that_reading(spark):
    invalid_elements = [
        '"7"',
        '""',
        '"NaN"',
        '"Infinity"',
        "null",
        "true",
        "[1]",
        "[]",
        '{"a": 1}',
        "1e999",
    ]
    body = '{{"daily": {{"time": [null, null, null], "rain_sum": [0.1, {}, 3]}}}}'
    responses = [
        make_weather_response(n, body=body.format(element))
        for n, element in enumerate(invalid_elements)
    ]
    decoded_df = decode_weather_responses(
        make_input_df(spark, "weather_responses", responses)
    )
    expected_series = [(0, 0.1), (1, None), (2, 3.0)]
    assert_rows_equal(
        decoded_df.select("position", "rain_sum_mm"),
        expected_series * len(invalid_elements),
    )
