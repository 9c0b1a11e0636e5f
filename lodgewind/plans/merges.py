"""Upserts into published dimensions. Readers see the previous version until a merge completes.

Each row's merge action is stored in the data files but excluded from the published schema.
"""

from pyspark.sql import DataFrame

from lodgewind.operators.joins import upsert
from lodgewind.operators.ranking import get_latest_records
from lodgewind.runtime import checkpoint
from lodgewind.schemas import HOST_ATTRIBUTES, WEATHER_MEASURES
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.downloads import get_loaded_records
from lodgewind.sources.weather_responses import decode_weather_responses
from lodgewind.warehouse import dimensions
from lodgewind.warehouse.staging import WEATHER_DAY_KEY, filter_dated_weather


def merge_hosts(catalog: Catalog, staged: DataFrame) -> DataFrame:
    """Upsert each host's latest attributes into `dim_host` and return it with `action`."""
    incoming = dimensions.dim_host(staged)
    merged = upsert(catalog.read("dim_host"), incoming, ["host_id"], HOST_ATTRIBUTES)
    (draft,) = catalog.write_drafts(dim_host=merged).values()
    catalog.publish({"dim_host": draft.without("action")})
    return draft.read()


def merge_weather(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Upsert downloaded days into `dim_weather` and return it with `response_id` and `action`.

    If several responses cover a day, the most recently fetched takes precedence. Responses that
    fail to load are skipped and recorded in the `rejected_responses` table.
    """
    decoded = checkpoint(decode_weather_responses(responses))
    incoming = get_latest_records(
        filter_dated_weather(get_loaded_records(decoded)),
        WEATHER_DAY_KEY,
        ["fetched_at", "response_id", "position"],
    ).select(*WEATHER_DAY_KEY, *WEATHER_MEASURES, "response_id")
    merged = upsert(
        catalog.read("dim_weather"), incoming, WEATHER_DAY_KEY, WEATHER_MEASURES
    )
    rejected = decoded.filter("status != 'ok'")
    drafts = catalog.write_drafts(
        dim_weather=merged.select(dimensions.weather_key().alias("weather_id"), "*"),
        rejected_responses=rejected.select(
            "response_id", "market_id", "status", "message"
        ),
    )
    weather_draft = drafts["dim_weather"]
    catalog.publish(
        drafts | {"dim_weather": weather_draft.without("response_id", "action")}
    )
    return weather_draft.read()
