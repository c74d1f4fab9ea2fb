"""Configuration for a flight delay study."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

# The five large airports whose departures are studied by default.
STUDY_AIRPORTS = ("ORD", "JFK", "ATL", "DFW", "LAX")

# The default holiday calendar, covering the training year and the test year.
HOLIDAYS = tuple(date.fromisoformat(day) for day in """
    2007-01-01 2007-01-15 2007-02-19 2007-05-28 2007-06-07 2007-07-04
    2007-09-03 2007-10-08 2007-11-11 2007-11-22 2007-12-25
    2008-01-01 2008-01-21 2008-02-18 2008-05-22 2008-05-26 2008-07-04
    2008-09-01 2008-10-13 2008-11-11 2008-11-27 2008-12-25
    """.split())


@dataclass(frozen=True)
class ModelSettings:
    """Classifier hyperparameters.

    Attributes:
        svm_steps: Maximum number of subgradient descent iterations for an SVM.
        svm_penalty: SVM L2 regularisation strength, applied to half the sum of squared weights.
        svm_step_size: Initial SVM step size.
        tree_depth: Maximum depth of a decision tree.
        tree_bins: Number of bins per feature for a decision tree's candidate splits.
        forest_trees: Number of trees in a random forest.
        forest_depth: Maximum depth of each tree in a random forest.
        forest_bins: Number of bins per feature for a random forest's candidate splits.
        tree_bundles: Example count up to which all tree models train on one row per example.
            Above it, identical examples are aggregated into weighted rows, each holding at most
            ``1 / tree_bundles`` of the data. No examples are dropped, but forest bootstrapping and
            split threshold sampling then draw whole weighted rows. ``None`` disables aggregation.
    """

    svm_steps: int = 100
    svm_penalty: float = 1.0
    svm_step_size: float = 1.0
    tree_depth: int = 10
    tree_bins: int = 100
    forest_trees: int = 10
    forest_depth: int = 4
    forest_bins: int = 32
    tree_bundles: int | None = 1_000_000

    def __post_init__(self) -> None:
        min_values = {
            "tree_bins": 2,
            "forest_bins": 2,
            "forest_trees": 1,
            "tree_bundles": 1,
        }
        for name, value in asdict(self).items():
            if value is not None and value < min_values.get(name, 0):
                raise ValueError(f"{name} must be at least {min_values.get(name, 0)}")


@dataclass(frozen=True)
class Settings:
    """Settings for the study's scope and the handling of invalid records.

    Attributes:
        airports: Origin airports to include, matched exactly. ``None`` includes all airports.
        holidays: Holiday dates used to compute ``days_to_holiday``.
        late_minutes: Minimum departure delay, in minutes, for a flight to be labelled late.
        train_year: Year used to fit models and scalers.
        test_year: Year used to evaluate models.
        strict: Fail on the first invalid record instead of dropping it.
        models: Classifier hyperparameters.
    """

    airports: tuple[str, ...] | None = STUDY_AIRPORTS
    holidays: tuple[date, ...] = HOLIDAYS
    late_minutes: float = 15.0
    train_year: int = 2007
    test_year: int = 2008
    strict: bool = False
    models: ModelSettings = ModelSettings()

    def __post_init__(self) -> None:
        if self.train_year == self.test_year:
            raise ValueError("the training year and the test year must differ")

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        fields = json.loads(text)
        airports = fields["airports"]
        fields["airports"] = None if airports is None else tuple(airports)
        fields["holidays"] = tuple(map(date.fromisoformat, fields["holidays"]))
        fields["models"] = ModelSettings(**fields["models"])
        return cls(**fields)


DEFAULTS = Settings()
