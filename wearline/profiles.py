"""Fleet profiles: everything that differs between two kinds of fleet.

Operators never branch on a dataset name; they read key names, thresholds,
outcome columns and the cost matrix from a profile.  Two presets ship with the
library (trucks with numeric time steps, disk drives with calendar days) and
users may build their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FleetProfile:
    """Static description of one fleet's raw layout and scoring rules.

    ``class_bounds`` lists ``(upper_bound, label)`` pairs in increasing bound
    order: a remaining life at or below a bound gets that label, larger,
    censored or non-finite lives get ``default_class``.
    ``cost_matrix[t][p]`` is the cost of predicting ``p`` for true class ``t``.
    """

    name: str
    asset_col: str
    time_col: str
    time_kind: str
    value_cols: tuple[str, ...]
    trend_cols: tuple[str, ...] | None
    histogram_cols: tuple[str, ...]
    outcome_cols: tuple[str, ...]
    class_bounds: tuple[tuple[float, int], ...]
    cost_matrix: tuple[tuple[int, ...], ...]
    nan_as_null: bool
    window: int = 5
    default_class: int = 0
    spec_cols: tuple[str, ...] = field(default_factory=tuple)

    @property
    def n_classes(self) -> int:
        return len(self.cost_matrix)


TRUCK_SENSORS = (
    "sensor_171_0", "sensor_666_0", "sensor_427_0", "sensor_837_0", "sensor_212_0",
    "sensor_318_0", "sensor_380_0", "sensor_512_0", "sensor_601_0", "sensor_745_0",
)
TRUCK_HISTOGRAM = tuple(f"sensor_167_{i}" for i in range(10))
SMART_COLS = tuple(
    f"smart_{i}_raw" for i in (1, 5, 9, 12, 187, 188, 194, 197, 198, 199, 241, 255)
)

TRUCKS = FleetProfile(
    name="scania",
    asset_col="vehicle_id",
    time_col="time_step",
    time_kind="numeric",
    value_cols=TRUCK_SENSORS + TRUCK_HISTOGRAM + ("split",),
    # The five columns that get trend features in the truck flows.
    trend_cols=("sensor_171_0", "sensor_666_0", "sensor_427_0", "sensor_837_0", "sensor_167_0"),
    histogram_cols=TRUCK_HISTOGRAM,
    outcome_cols=("length_of_study_time_step", "in_study_repair", "rul", "label"),
    # Remaining life (time steps) at or below 6, 12, 24, 48 -> classes 4, 3, 2, 1.
    class_bounds=((6.0, 4), (12.0, 3), (24.0, 2), (48.0, 1)),
    # Truck costs: row = true class 0-4, column = predicted class.
    cost_matrix=(
        (0, 20, 30, 40, 50),
        (200, 0, 20, 30, 40),
        (300, 200, 0, 20, 30),
        (400, 300, 200, 0, 20),
        (500, 400, 300, 200, 0),
    ),
    nan_as_null=True,
    spec_cols=tuple(f"spec_{i}" for i in range(8)),
)

DRIVES = FleetProfile(
    name="backblaze",
    asset_col="serial_number",
    time_col="date",
    time_kind="date",
    value_cols=("model", "capacity_bytes", "failure") + SMART_COLS + ("split",),
    trend_cols=None,
    histogram_cols=(),
    outcome_cols=("failure", "failure_date", "days_to_failure", "label"),
    # Days to failure at or below 10, 20 -> classes 2, 1 (negative days count as 2).
    class_bounds=((10.0, 2), (20.0, 1)),
    # Drive costs: row = true class 0-2, column = predicted class.
    cost_matrix=(
        (0, 1, 3),
        (4, 0, 2),
        (15, 5, 0),
    ),
    nan_as_null=False,
)

_PROFILES = {TRUCKS.name: TRUCKS, DRIVES.name: DRIVES}


def get_profile(name: str) -> FleetProfile:
    """Return the preset profile for ``name`` (case and surrounding space ignored).

    Raises ``ValueError`` for an unknown name instead of silently falling back.
    """
    key = name.strip().lower()
    if key not in _PROFILES:
        raise ValueError(f"unknown fleet profile {name!r}; known: {sorted(_PROFILES)}")
    return _PROFILES[key]
