"""Validation rules for raw records, and quarantining of the records that violate them.

Each rule is a condition that is true for an invalid record. A null result is not a violation.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, expr, size, when

from lodgewind.functions.parsing import parse_date, parse_flag, parse_price, parse_rate
from lodgewind.operators.ranking import deduplicate
from lodgewind.schemas import SCORES, WEATHER_MEASURES
from lodgewind.sources.catalog import Catalog, new_run_id
from lodgewind.warehouse.staging import TEXT_PARSERS

# Strings that the feed uses for missing values; these do not count as parse failures.
MISSING_VALUE_MARKERS = ("", "N/A")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _any_out_of_range(
    columns: Iterable[str], min_value: float, max_value: float
) -> Column:
    return _any_of(
        expr(f"{name} NOT BETWEEN {min_value} AND {max_value}") for name in columns
    )


def _any_unparseable(parser: Callable[[Column], Column]) -> Column:
    columns = [
        F.col(name) for name, col_parser in TEXT_PARSERS.items() if col_parser is parser
    ]
    return _any_of(
        ~col.isin(*MISSING_VALUE_MARKERS) & parser(col).isNull() for col in columns
    )


def get_listing_rules() -> dict[str, Column]:
    """Return the validation rules for raw listing records, keyed by name."""
    return {
        "missing_key": expr("id IS NULL OR host_id IS NULL OR last_scraped IS NULL"),
        "bad_date": _any_unparseable(parse_date),
        "bad_price": _any_unparseable(parse_price),
        "bad_rate": _any_unparseable(parse_rate),
        "bad_flag": _any_unparseable(parse_flag),
        "bad_position": expr(
            "abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)"
        ),
        "bad_nights": expr("minimum_nights > maximum_nights"),
        "bad_days": _any_out_of_range(
            ["availability_365", "estimated_occupancy_l365d"], 0, 365
        ),
        "bad_reviews": expr("number_of_reviews_ltm > number_of_reviews"),
        "bad_score": _any_out_of_range(SCORES, 0, 5),
    }


def get_weather_rules() -> dict[str, Column]:
    """Return the validation rules for raw weather records, keyed by name."""
    return {
        "missing_date": expr("date IS NULL"),
        "no_measures": coalesce(*WEATHER_MEASURES).isNull(),
        "bad_temperature": expr(
            "temp_min_c > temp_mean_c OR temp_min_c > temp_max_c OR temp_mean_c > temp_max_c"
        ),
        "bad_sunshine": expr(
            "sunshine_duration_s < 0 OR sunshine_duration_s > daylight_duration_s"
        ),
        "bad_precipitation": expr(
            "precipitation_sum_mm < 0 OR rain_sum_mm < 0 OR rain_sum_mm > precipitation_sum_mm"
        ),
        "bad_hours": _any_out_of_range(["precipitation_hours"], 0, 24),
        "bad_wind": expr("wind_max_speed_kmh < 0")
        | _any_out_of_range(["wind_dominant_direction_deg"], 0, 360),
    }


def with_rule_violations(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a `rules` column with the names of the rules that each record violates."""
    # Using nulls and array_compact would force interpreted evaluation, at half the speed.
    violations = [
        when(condition, name).otherwise("") for name, condition in rules.items()
    ]
    return records.withColumn("rules", array_remove(array(*violations), ""))


def quarantine(
    catalog: Catalog, name: str, records: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate records and publish each, unchanged, to `<name>_accepted` or `<name>_quarantine`.

    Returns the published quarantine table, whose `rules` column lists each record's violations.
    """
    validated = with_rule_violations(deduplicate(records, "record_id"), rules)
    status = when(size("rules") > 0, "quarantine").otherwise("accepted")
    # Both tables are partitions of a single write, so records are read and validated only once.
    classified = validated.withColumn("verdict", status)
    draft = catalog.draft(
        f"{name}_judged", classified.schema, new_run_id(), ["verdict"]
    )
    draft.write(classified)
    catalog.publish(
        {
            f"{name}_accepted": draft.partition("accepted", records.schema),
            f"{name}_quarantine": draft.partition("quarantine", validated.schema),
        }
    )
    return catalog.read(f"{name}_quarantine")
