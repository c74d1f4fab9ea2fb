"""Linear classifiers, applied as plain column arithmetic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gatehold.functions.numbers import double_literal
from gatehold.functions.statistics import sigmoid


@dataclass(frozen=True)
class LinearModel:
    """Predicts a late departure where ``intercept + weights · inputs`` is above 0.

    Attributes:
        inputs: A column name or SQL expression per weight.
        loss: The training objective at these weights, if the trainer minimises one.
        n_steps: The number of steps taken, if the trainer counts them.
    """

    inputs: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0
    loss: float | None = None
    n_steps: int | None = None

    def margin_sql(self) -> str:
        products = " + ".join(
            f"{double_literal(weight)} * ({value})"
            for weight, value in zip(self.weights, self.inputs, strict=True)
        )
        return f"({double_literal(self.intercept)} + ({products or '0D'}))"

    def margin(self) -> Column:
        return expr(self.margin_sql())

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def prediction(self) -> Column:
        return expr(f"double({self.margin_sql()} > 0)")

    def scores(self) -> dict[str, Column]:
        """Everything the model says about an example, by column name."""
        return {
            "margin": self.margin(),
            "probability": self.probability(),
            "prediction": self.prediction(),
        }
