"""Business parameters of the recommender and their defaults."""

from __future__ import annotations

from dataclasses import astuple, dataclass

CLASS = "class"
SUBCLASS = "subclass"
PRODUCT = "product"
CATEGORY_LEVELS = (CLASS, SUBCLASS)

# Product-to-subclass relationship types, in order of precedence.
TIERS = ("own", "sibling", "direct", "indirect")

# Sentinel product, subclass and class id for items missing from the catalog.
UNKNOWN = -1


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Thresholds:
    """Minimum support and confidence for an association rule; both bounds are inclusive."""

    support: float = 0.04
    confidence: float = 0.30

    def __post_init__(self) -> None:
        _require(
            0 <= self.support <= 1, f"support must lie in [0, 1], not {self.support}"
        )
        _require(
            0 <= self.confidence <= 1,
            f"confidence must lie in [0, 1], not {self.confidence}",
        )


@dataclass(frozen=True)
class Mining:
    """Rule thresholds for each of the two category levels."""

    classes: Thresholds = Thresholds()
    subclasses: Thresholds = Thresholds()

    @classmethod
    def uniform(cls, thresholds: Thresholds) -> Mining:
        return cls(thresholds, thresholds)

    def by_level(self) -> dict[str, Thresholds]:
        return {CLASS: self.classes, SUBCLASS: self.subclasses}


@dataclass(frozen=True)
class Weights:
    """Affinity weights between a product and buyers of a subclass, per relationship tier."""

    own: float = 1.0
    sibling: float = 0.5
    direct: float = 1.0
    indirect: float = 0.25

    def __post_init__(self) -> None:
        _require(
            self.own > 0, "the weight of a product's own subclass must be positive"
        )
        _require(min(astuple(self)) >= 0, "weights cannot be negative")


@dataclass(frozen=True)
class Caps:
    """Maximum number of products per subclass and per class in a recommendation list."""

    per_subclass: int = 1
    per_class: int = 1

    def __post_init__(self) -> None:
        _require(min(astuple(self)) >= 1, "diversity caps must be at least 1")


@dataclass(frozen=True)
class Assignment:
    """Parameters for assigning anonymous baskets to customer ids ``0 .. customers - 1``."""

    customers: int = 100
    seed: int = 1

    def __post_init__(self) -> None:
        _require(self.customers >= 1, "there must be at least one customer")


@dataclass(frozen=True)
class Clustering:
    """Parameters of k-means segmentation."""

    clusters: int = 7
    iterations: int = 20
    seed: int = 1
    feature_cap: float = 5.0

    def __post_init__(self) -> None:
        _require(self.clusters >= 1, "there must be at least one cluster")
        _require(self.iterations >= 1, "there must be at least one iteration")
        _require(self.feature_cap > 0, "the feature cap must be positive")
