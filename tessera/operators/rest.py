"""REST resources in staging: delivery records and couriers.

Both resources arrive whole on every fetch. Staging keeps their fields as
text, bound by name, except the two delivery times, which are read at full
precision (unreadable text gives NULL). Identical records returned twice
collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import read_timestamp

DELIVERY_FIELDS = [
    "order_id",
    "order_date_created",
    "delivery_id",
    "deliveryman_id",
    "delivery_address",
    "delivery_time",
    "rating",
    "tips",
]
DELIVERY_TIMES = ("order_date_created", "delivery_time")
COURIER_FIELDS = ["_id", "name"]


def stage_delivery(delivery: DataFrame) -> DataFrame:
    """Staged delivery rows: one per distinct record, times parsed, the rest text."""
    cols = []
    for name in DELIVERY_FIELDS:
        c = F.col(name)
        cols.append((read_timestamp(c) if name in DELIVERY_TIMES else c.cast("string")).alias(name))
    return delivery.select(*DELIVERY_FIELDS).dropDuplicates().select(*cols)


def stage_courier(courier: DataFrame) -> DataFrame:
    """Staged courier rows, one per record, as text."""
    return courier.select(*[F.col(c).cast("string").alias(c) for c in COURIER_FIELDS])
