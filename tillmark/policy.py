"""The business reporting window and the default thresholds for analyses."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class ReportingWindow:
    """An inclusive range of calendar years to report on. Recency is measured from `last_day`, not the current date."""

    first_year: int = 2018
    last_year: int = 2021

    def __post_init__(self) -> None:
        if not 1900 <= self.first_year <= self.last_year <= 2999:
            raise ValueError(
                f"{self.first_year} to {self.last_year} is no range of years"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def months(self) -> int:
        return 12 * len(self.years)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    def span(self, start: int | None, end: int | None) -> tuple[int, int]:
        """Return the start and end years to compare, defaulting to the window's first and last year."""
        return start or self.first_year, end or self.last_year


DEFAULT_WINDOW = ReportingWindow()

# Minimum sample sizes: the margin or return rate of a smaller group is mostly noise.
MIN_BAND_LINES = 200
MIN_TEN_POINT_BAND_LINES = 1000
MIN_PRODUCT_LINES = 50
MIN_PRODUCT_ORDERS = 200

# Discount policy: band width, heavy and deep discount thresholds, and proposed caps.
BAND_WIDTH = Decimal("0.05")
HEAVY_DISCOUNT = Decimal("0.30")
DEEP_DISCOUNT = Decimal("0.50")
FLAT_CAP = Decimal("0.30")
APPROVAL_CEILING = Decimal("0.85")
CANDIDATE_CAPS = tuple(
    Decimal(cap) for cap in ("0.15", "0.20", "0.25", "0.30", "0.40", "0.50")
)

# What-if ranges. The survival rate is the share of orders still placed once their discount is capped.
CAP_STEPS = tuple(BAND_WIDTH * step for step in range(1, 13))
SURVIVAL_STEPS = tuple(Decimal("0.05") * step for step in range(21))
SURVIVAL_RATE = Decimal("0.75")

# The share of inactive customers' historical profit that a win-back campaign is assumed to recover.
WIN_BACK_RATE = Decimal("0.10")

# Distinct-count sketches with 2^14 buckets have a standard error below 1%.
SKETCH_LOG2_BUCKETS = 14
