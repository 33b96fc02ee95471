"""Definitions of the four report pages and the dataset behind each visual and slicer."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from tillmark.policy import CAP_STEPS, SURVIVAL_STEPS


@dataclass(frozen=True)
class Visual:
    """Measures grouped by attributes. A card has no grouping attributes, so it returns a single row."""

    measures: tuple[str, ...]
    by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Slicer:
    """A slicer that lists the values of a dimension column."""

    table: str
    attribute: str


@dataclass(frozen=True)
class WhatIfParameter:
    """A what-if parameter and its allowed values."""

    parameter: str
    values: tuple[Decimal, ...]


@dataclass(frozen=True)
class BreakevenChart:
    """The break-even discount caps, computed over all years and regions regardless of slicer filters."""


Dataset = Visual | Slicer | WhatIfParameter | BreakevenChart


def _build_cards(*measures: str) -> dict[str, Visual]:
    return {f"{name}_card": Visual((name,)) for name in measures}


_YEAR_SLICER = {"year_slicer": Slicer("dim_date", "year")}

PAGES: Mapping[str, Mapping[str, Dataset]] = {
    "margin": {
        **_YEAR_SLICER,
        "region_slicer": Slicer("dim_geography", "region"),
        "discount_cap_slicer": WhatIfParameter("discount_cap", CAP_STEPS),
        "survival_rate_slicer": WhatIfParameter("survival_rate", SURVIVAL_STEPS),
        **_build_cards(
            "revenue",
            "profit",
            "margin_pct",
            "weighted_discount_pct",
            "return_rate_pct",
        ),
        **_build_cards(
            "profit_at_50_plus", "breakeven_survival_rate_pct", "data_through"
        ),
        "by_month": Visual(("revenue", "profit"), by=("year_month",)),
        "by_discount_band": Visual(("margin_pct",), by=("discount_band",)),
        "cap_range": Visual(
            ("recovery_upper", "recovery_lower", "recovery_at_survival")
        ),
        "breakeven_caps": BreakevenChart(),
    },
    "products": {
        **_YEAR_SLICER,
        "category_matrix": Visual(
            (
                "revenue",
                "profit",
                "margin_pct",
                "weighted_discount_pct",
                "return_rate_pct",
            ),
            by=("category", "sub_category"),
        ),
        "scatter": Visual(
            ("revenue", "margin_pct", "units"), by=("product_name", "category")
        ),
        "against_company": Visual(
            ("revenue", "profit", "margin_pct", "margin_vs_company_pp"),
            by=("sub_category",),
        ),
        "margin_by_sub_category": Visual(("margin_pct",), by=("sub_category",)),
    },
    "regions": {
        **_YEAR_SLICER,
        "scorecard": Visual(
            ("revenue", "margin_pct", "attainment_pct", "target_status"), by=("region",)
        ),
        "against_target": Visual(("revenue", "revenue_target"), by=("region",)),
        "margin_by_year": Visual(("margin_pct",), by=("year", "region")),
        "margin_by_state": Visual(("margin_pct",), by=("state",)),
    },
    "returns": {
        **_YEAR_SLICER,
        **_build_cards(
            "customers", "repeat_rate_pct", "return_rate_pct", "net_margin_pct"
        ),
        "rate_by_month": Visual(("return_rate_pct",), by=("year_month",)),
        "rate_by_sub_category": Visual(("return_rate_pct",), by=("sub_category",)),
        "gross_to_net": Visual(("revenue", "returned_revenue", "net_revenue")),
    },
}
