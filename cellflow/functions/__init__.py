"""Column expressions (JVM-side, code-generated) shared by the operators."""

from cellflow.functions.geo import haversine_m, point_in_ring
from cellflow.functions.timefn import (
    epoch_us,
    from_epoch_us,
    floor_ts,
    micros_between,
    is_night,
    is_work_time,
    is_weekday,
)

__all__ = [
    "haversine_m",
    "point_in_ring",
    "epoch_us",
    "from_epoch_us",
    "floor_ts",
    "micros_between",
    "is_night",
    "is_work_time",
    "is_weekday",
]
