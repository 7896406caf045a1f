"""Configuration for the forecast period and model presets."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date, timedelta

from shelfcast import columns
from shelfcast.errors import SettingsError


@dataclass(frozen=True)
class Season:
    """A calendar year of history and the first ``horizon`` ISO weeks of the following year.

    Models are trained on the weeks up to ``split_week`` and validated on the rest.
    """

    year: int = 2022
    split_week: int = 40
    horizon: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.split_week <= self.last_week:
            raise SettingsError(f"split_week must be between 1 and {self.last_week}")
        if not 1 <= self.horizon <= 52:
            raise SettingsError("horizon must be between 1 and 52 weeks")

    @property
    def history_days(self) -> tuple[date, date]:
        """Half-open date range ``[start, end)`` of the history."""
        return date(self.year, 1, 1), date(self.year + 1, 1, 1)

    @property
    def horizon_days(self) -> tuple[date, date]:
        """Half-open date range ``[start, end)`` of the forecast horizon."""
        monday = date.fromisocalendar(self.year + 1, 1, 1)
        return monday, monday + timedelta(weeks=self.horizon)

    @property
    def first_monday(self) -> date:
        """Start date of ISO week 1 of the history year."""
        return date.fromisocalendar(self.year, 1, 1)

    @property
    def iso_weeks(self) -> int:
        """Number of ISO weeks from ``first_monday`` to the start of the forecast horizon."""
        return date(self.year, 12, 28).isocalendar().week

    @property
    def last_week(self) -> int:
        """Largest week number in the history; early January may fall in the previous year's last ISO week."""
        return max(self.iso_weeks, date(self.year, 1, 1).isocalendar().week)

    def days_of_weeks(self, weeks: Container[int]) -> list[tuple[date, date]]:
        """Return half-open date ranges covering the historical sales for the given week numbers."""
        mondays = (
            self.first_monday + timedelta(weeks=offset)
            for offset in range(-1, self.iso_weeks + 1)
        )
        return [
            (day, day + timedelta(weeks=1))
            for day in mondays
            if day.isocalendar().week in weeks
        ]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at each split.

    ``max_bins`` is the number of candidate thresholds per feature; 64 is enough to separate all
    weeks. The trees are split into ``groves`` sub-forests, which can be trained in parallel.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int = 1
    max_bins: int = 64
    seed: int = 42
    groves: int = 8


@dataclass(frozen=True)
class Preset:
    """A feature list, in vector order, and the settings of the random forest trained on it.

    The last two fields can prevent target leakage into validation scores, at the cost of
    comparability with past results. By default, moving averages include the current week, and store
    and product statistics include the validation weeks.
    """

    name: str
    features: tuple[str, ...]
    forest: ForestSettings
    validate: bool = True
    averages_include_label: bool = True
    statistics_through_week: int | None = None

    @property
    def uses_history(self) -> bool:
        return any(name in columns.HISTORY_FEATURES for name in self.features)

    @classmethod
    def from_dict(cls, fields: dict) -> Preset:
        """Rebuild a preset from ``dataclasses.asdict`` output after a JSON round trip."""
        forest = ForestSettings(**fields["forest"])
        return cls(
            **{**fields, "features": tuple(fields["features"]), "forest": forest}
        )


_DEEP_FOREST = ForestSettings(trees=100, max_depth=15, min_leaf_rows=2)

QUICK = Preset(
    name="quick",
    features=(
        *columns.CALENDAR_FEATURES,
        *columns.statistics("mean", "std"),
        *columns.ENCODED_FEATURES,
        columns.INTERACTION,
    ),
    forest=ForestSettings(trees=50, max_depth=10),
    validate=False,
)
SIMPLE = Preset(
    name="simple",
    features=(
        *columns.CALENDAR_FEATURES,
        *columns.statistics("mean", "std", "min", "max", "count"),
        *columns.ENCODED_FEATURES,
        columns.INTERACTION,
    ),
    forest=_DEEP_FOREST,
)
ADVANCED = Preset(
    name="advanced",
    features=(
        *columns.CALENDAR_FEATURES,
        *columns.HISTORY_FEATURES,
        *columns.statistics("mean", "std", "min", "max"),
        *columns.ENCODED_FEATURES,
    ),
    forest=_DEEP_FOREST,
)
PRESETS = (QUICK, SIMPLE, ADVANCED)
