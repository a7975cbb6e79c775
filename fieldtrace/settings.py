"""Configuration shared by all jobs for a season."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Season:
    """A crop season divided into equal-length periods, the last of which contains `end`."""

    start: date = date(2023, 11, 1)
    end: date = date(2024, 8, 31)
    period_days: int = 15

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the season ends ({self.end}) before it starts ({self.start})"
            )
        if self.period_days < 1:
            raise ValueError("a period lasts at least one day")

    @property
    def n_periods(self) -> int:
        return (self.end - self.start).days // self.period_days + 1

    @property
    def period_starts(self) -> list[date]:
        return [
            self.start + timedelta(self.period_days * i) for i in range(self.n_periods)
        ]

    @property
    def last_period_end(self) -> date:
        return self.start + timedelta(self.period_days * self.n_periods - 1)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees grow until leaves are pure or to MLlib's depth limit."""

    n_trees: int = 300
    max_depth: int = 30
    max_bins: int = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Per-class boosting hyperparameters. Training stops early if validation gain is below 1%."""

    n_iterations: int = 100
    max_depth: int = 5
    step_size: float = 0.3
    min_leaf_rows: int = 10


@dataclass(frozen=True)
class Settings:
    """Tunable parameters for a run. Derive variants with `dataclasses.replace`."""

    season: Season = Season()
    # An empty tuple selects every zone in the zones table.
    zone_ids: tuple[int, ...] = ()

    # Imagery. Scene classes 4 and 5 are vegetation and bare soil; band values include an offset.
    collection: str = "optical-l2a"
    max_cloud_cover: float = 60.0
    clear_scene_classes: tuple[int, ...] = (4, 5)
    reflectance_offset: int = 1000

    # Parcels. The non-crop codes are unused land, field borders and fallow.
    scan_margin_m: int = 100
    non_crop_codes: tuple[str, ...] = ("SNE", "BOR", "JAC")
    min_area_ha: float = 0.5
    erosion_m: float = 15.0
    max_classes: int = 8
    min_parcels_per_class: int = 50

    # Spring slope endpoints: (month, day) in the season's first and last year, respectively.
    slope_from: tuple[int, ...] = (3, 1)
    slope_to: tuple[int, ...] = (4, 15)

    # Validation and models.
    block_m: int = 2000
    n_folds: int = 5
    test_share: float = 0.25
    seed: int = 42
    permutation_repeats: int = 10
    # Caps training cost; see `learning.models.class_sample_sizes`. All rows are still scored.
    max_training_rows: int = 2000
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if self.erosion_m <= 0 or self.block_m <= 0:
            raise ValueError("erosion_m and block_m are positive distances")
        if self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if self.max_training_rows < 1:
            raise ValueError("max_training_rows is positive")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share lies strictly between 0 and 1")

    def describe(self, names: Sequence[str]) -> dict[str, str]:
        """Return the named settings as strings, to store with results that depend on them."""
        return {name: repr(getattr(self, name)) for name in names}


DEFAULTS = Settings()

# Settings that affect the cube and the signatures, respectively. Changing any other setting
# does not invalidate these expensive results.
IMAGERY_SETTINGS = (
    "season",
    "zone_ids",
    "collection",
    "max_cloud_cover",
    "clear_scene_classes",
    "reflectance_offset",
)
PARCEL_SETTINGS = (
    "scan_margin_m",
    "non_crop_codes",
    "min_area_ha",
    "erosion_m",
    "max_classes",
    "min_parcels_per_class",
)
