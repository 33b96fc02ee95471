"""Discount banding schemes. They agree only on multiples of 0.05, so each is a separate function.

All operate on exact decimals and return null for a null discount.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_string, when

from tillmark.functions.arithmetic import ColumnOrName, to_column
from tillmark.policy import BAND_WIDTH

BAND_TYPE = "decimal(4,2)"
_BANDS_PER_UNIT = int(1 / BAND_WIDTH)

# Band labels mapped to their inclusive lower bounds. The prefixes make the labels sort by ascending discount.
_MIX_BANDS = {
    "1 0%": "0",
    "2 1-19%": "0.0001",
    "3 20-29%": "0.20",
    "4 30-49%": "0.30",
    "5 50%+": "0.50",
}
_POLICY_LEVELS = {
    "a under 20%": "0",
    "b 20-29%": "0.20",
    "c 30-39%": "0.30",
    "d 40-49%": "0.40",
    "e 50%+": "0.50",
}


def label_by_lower_bound(
    value: ColumnOrName, lower_bounds: Mapping[str, str | int]
) -> Column:
    """Return the label of the highest bound at or below `value`. `lower_bounds` must be in ascending order."""
    value = to_column(value)
    return coalesce(
        *(
            when(value >= Decimal(bound), label)
            for label, bound in reversed(lower_bounds.items())
        )
    )


def nearest_band(discount: ColumnOrName = "discount") -> Column:
    """Round the discount half up to the nearest multiple of 0.05."""
    return (F.round(to_column(discount) * _BANDS_PER_UNIT) * BAND_WIDTH).cast(BAND_TYPE)


def floor_band(discount: ColumnOrName = "discount") -> Column:
    """Round the discount down to a multiple of 0.05."""
    return (floor(to_column(discount) * _BANDS_PER_UNIT) * BAND_WIDTH).cast(BAND_TYPE)


def ten_point_band(discount: ColumnOrName = "discount") -> Column:
    """Return the ten-point band label: `00%` for full price, then `00-9%`, `10-19%` and so on."""
    start = floor(to_column(discount) * 10).cast("int") * 10
    return when(to_column(discount) == 0, "00%").when(
        start >= 0, format_string("%02d-%d%%", start, start + 9)
    )


def mix_band(discount: ColumnOrName = "discount") -> Column:
    """Bucket the discount into one of five bands, with full-price sales in their own band."""
    return label_by_lower_bound(discount, _MIX_BANDS)


def policy_level(discount: ColumnOrName = "discount") -> Column:
    """Bucket the discount into one of five levels around the range of candidate discount caps."""
    return label_by_lower_bound(discount, _POLICY_LEVELS)
