"""Parameters of the risk model and the business case. The defaults match the filed 2025 model."""

from __future__ import annotations

from dataclasses import dataclass

MODEL_YEAR = 2025

# Rider types covered by the published tariff.
CASUAL = "casual"
MEMBER = "member"
RIDER_TYPES = (CASUAL, MEMBER)

# Distance metrics: planar Web-Mercator distance or ground distance.
MERCATOR = "mercator"
GROUND = "ground"
METRICS = (MERCATOR, GROUND)


@dataclass(frozen=True)
class FileNames:
    """Glob patterns (* and ?) for landed files. {year} is a placeholder for the model year."""

    trip_archives: str = "{year}??-tripdata.zip"
    crash_exports: str = "crashes.csv"
    vehicle_exports: str = "vehicles.csv"


@dataclass(frozen=True)
class BoundingBox:
    """The city's extent in degrees, with inclusive bounds."""

    min_lat: float = 40.4
    max_lat: float = 40.95
    min_lng: float = -74.3
    max_lng: float = -73.6

    def __post_init__(self) -> None:
        if self.min_lat > self.max_lat or self.min_lng > self.max_lng:
            raise ValueError(f"empty bounding box: {self}")

    @property
    def centre(self) -> tuple[float, float]:
        return (self.min_lat + self.max_lat) / 2, (self.min_lng + self.max_lng) / 2


@dataclass(frozen=True)
class CrashScope:
    """Filters for the collisions used to fit the model. A year of None keeps the full history."""

    year: int | None = MODEL_YEAR
    box: BoundingBox = BoundingBox()


@dataclass(frozen=True)
class DurationLimits:
    """Inclusive bounds on plausible ride duration, in minutes."""

    shortest_min: float = 1.0
    longest_min: float = 180.0


@dataclass(frozen=True)
class ScoringRules:
    """Parameters for scoring a station's risk from nearby crashes and its rides' destinations.

    The floor keeps the time and rider factors effective at stations with no crashes.
    """

    radius_m: float = 250.0
    metric: str = MERCATOR
    bike_crash_weight: float = 0.4
    casualty_weight: float = 0.4
    all_crash_weight: float = 0.2
    floor: float = 0.10
    local_weight: float = 0.70

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")
        if self.radius_m <= 0:
            raise ValueError("radius_m must be positive")
        if not 0 <= self.local_weight <= 1:
            raise ValueError("local_weight must lie in [0, 1]")


@dataclass(frozen=True)
class Tariff:
    """Pricing parameters: premium = base + loading * trip risk score, clamped to the bounds."""

    base_usd: float = 0.50
    loading_usd: float = 1.50
    min_usd: float = 0.50
    max_usd: float = 2.00

    def __post_init__(self) -> None:
        if self.min_usd > self.max_usd:
            raise ValueError("min_usd must not exceed max_usd")


@dataclass(frozen=True)
class Assumptions:
    """Business case inputs that cannot be derived from the trip and crash data."""

    yearly_bike_crashes: float = 6700.0
    operator_share: float = 0.10
    claim_rate: float = 0.50
    payout_usd: float = 5000.0
    casual_opt_in: float = 0.30
    member_opt_in: float = 0.10
    variable_expense_rate: float = 0.10
    fixed_expenses_usd: float = 200000.0
    partner_rate: float = 0.20


@dataclass(frozen=True)
class Proximity:
    """Inclusive distance and time thresholds for matching a crash to a ride."""

    radius_m: float = 250.0
    window_s: int = 30 * 60
