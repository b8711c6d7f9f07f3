"""Score requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcast.forecasting.predict import get_latest_models
from crashcast.forecasting.scoring import answer, deduplicate_requests
from crashcast.session import materialize
from crashcast.sources.warehouse import Warehouse
from crashcast.streaming.runner import start_stream

ANSWERS_TABLE = "answers"


def start_scoring(
    warehouse: Warehouse,
    deliveries: DataFrame,
    saves: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per request to ANSWERS_TABLE, deduplicating redeliveries however late they arrive.

    The latest model for each zip code is selected once at startup. Restart the stream to pick up newer models.
    """
    models = materialize(get_latest_models(saves, ["zip_code"]))
    requests = deduplicate_requests(deliveries.drop("received_at"))
    table = warehouse.table(ANSWERS_TABLE, day=None)
    return start_stream(
        warehouse,
        ANSWERS_TABLE,
        requests,
        lambda batch, load_id: table.append(answer(batch, models), load_id),
        every,
    )
