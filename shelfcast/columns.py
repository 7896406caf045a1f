"""Column names shared across the package.

Names follow the retailer's source files: ``pdv`` is a store, ``produto`` a product, and
``quantidade`` the units sold in a week. A *pair* is a store-product combination.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A store or product dimension: its key column, feature prefix and categorical attributes."""

    name: str
    key: str
    prefix: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{self.name}s"

    @property
    def listed(self) -> str:
        """Name of the flag column indicating that the id exists in its dimension table."""
        return f"{self.name}_listed"

    @property
    def described(self) -> str:
        """Name of the flag column indicating that the dimension row has no missing values."""
        return f"{self.name}_described"

    def statistic(self, stat: str) -> str:
        return (
            f"{self.prefix}_count" if stat == "count" else f"{self.prefix}_{stat}_qty"
        )


STORE = Entity("store", "pdv", "pdv", ("premise", "categoria_pdv"))
PRODUCT = Entity("product", "produto", "prod", ("categoria",))
ENTITIES = (STORE, PRODUCT)


def encoded(attribute: str) -> str:
    return f"{attribute}_encoded"


def statistics(*stats: str) -> tuple[str, ...]:
    """Return the column names for the given statistics, first for the store and then for the product."""
    return tuple(entity.statistic(stat) for entity in ENTITIES for stat in stats)


LABEL = "quantidade"
PAIR_KEY = ("pdv", "produto")
PANEL_KEY = ("week", *PAIR_KEY)
PANEL_COLUMNS = (*PANEL_KEY, LABEL)

CALENDAR_FEATURES = ("week", "week_sin", "week_cos")
LAGS = {lag: f"{LABEL}_lag_{lag}" for lag in (1, 2, 3, 4)}
MOVING_AVERAGES = {
    window_size: f"{LABEL}_ma_{window_size}" for window_size in (2, 4, 8)
}
HISTORY_FEATURES = (*LAGS.values(), *MOVING_AVERAGES.values())
ENCODED_FEATURES = tuple(
    encoded(attribute) for entity in ENTITIES for attribute in entity.attributes
)
INTERACTION = "pdv_prod_interaction"
_STATISTICS = ("mean", "std", "min", "max", "count")
# Features that depend only on the store-product pair and are fitted on the full panel.
FITTED_FEATURES = (*statistics(*_STATISTICS), *ENCODED_FEATURES, INTERACTION)
ALL_FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES, *FITTED_FEATURES)
FEATURE_GROUPS = {
    "calendar": CALENDAR_FEATURES,
    "history": HISTORY_FEATURES,
    **{
        entity.name: (
            *map(entity.statistic, _STATISTICS),
            *map(encoded, entity.attributes),
        )
        for entity in ENTITIES
    },
    "interaction": (INTERACTION,),
}
