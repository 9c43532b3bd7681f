"""Parameters of every stage, as frozen dataclasses with the documented defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# Forecast levels shared by forecasting and ordering. Their column labels are
# p{round(100*level)}: p33, p50, p67, p82, p90.
QUANTILE_LEVELS: tuple[float, ...] = (0.333, 0.5, 0.667, 0.818, 0.9)

# Admin and fee codes that are not products (compared after trimming and upper-casing).
DEFAULT_BLOCKLIST: tuple[str, ...] = ("POST", "DOT", "M", "BANK CHARGES", "ADJUST", "D", "CARRIAGE")

TIERS: tuple[str, ...] = ("low", "mid", "premium")


def level_label(level: float) -> str:
    """Column name of a forecast level: 0.333 -> 'p33'."""
    return f"p{round(level * 100)}"


def check_levels(levels: tuple[float, ...]) -> tuple[float, ...]:
    labels = [level_label(q) for q in levels]
    if len(set(labels)) != len(labels):
        raise ValueError(f"quantile levels {levels} give colliding column labels {labels}")
    if 0.5 not in levels:
        raise ValueError("the median level 0.5 is required: it is the baseline order")
    if any(not (0.0 < q < 1.0) for q in levels):
        raise ValueError(f"quantile levels must lie strictly between 0 and 1: {levels}")
    return tuple(levels)


@dataclass(frozen=True)
class CleaningRules:
    """The four cleaning rules applied to raw invoice lines."""

    blocklist: tuple[str, ...] = DEFAULT_BLOCKLIST
    drop_non_products: bool = True
    min_weeks: int = 20
    sample_rows: int = 1000


@dataclass(frozen=True)
class FeatureSpec:
    """Panel and feature settings of the forecast stage.

    ``lead_time`` is how many weeks before the forecast week the features end; 1 uses all earlier weeks.
    """

    lags: tuple[int, ...] = (1, 2, 3, 4)
    rolling_window: int = 4
    zero_fill: bool = True
    test_weeks: int = 12
    valid_weeks: int = 8
    trailing_weeks: int = 26
    lead_time: int = 1


@dataclass(frozen=True)
class CostModel:
    """One newsvendor cost setting.

    ``margins`` is the profit per unit sold as a fraction of unit price, by price
    tier (the underage cost); ``holding`` is the weekly cost of an unsold unit as
    a fraction of unit price (the overage cost).
    """

    holding: float = 0.10
    margins: dict[str, float] = field(
        default_factory=lambda: {"low": 0.05, "mid": 0.20, "premium": 0.45}
    )
    levels: tuple[float, ...] = QUANTILE_LEVELS
    round_orders: bool = True
    tier_cuts: tuple[float, float] = (1.0 / 3.0, 2.0 / 3.0)
    # Lower and upper tier cut and median of the prices, where they are known already.
    price_stats: tuple[float, float, float] | None = None

    def __hash__(self) -> int:
        return hash((self.holding, tuple(sorted(self.margins.items())), self.levels, self.round_orders))


DEFAULT_CLEANING = CleaningRules()
DEFAULT_FEATURES = FeatureSpec()
DEFAULT_COSTS = CostModel()
