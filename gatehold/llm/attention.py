"""A gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A *bag* is a group of consecutive rows in a feature matrix, and ``counts`` holds each bag's size.
"""

from __future__ import annotations

import numpy as np

from gatehold.llm.arrays import counts_to_offsets, concat_ranges

ENCODING_SIZE = 24
ATTENTION_SIZE = 12
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Floor on the standard deviation, so standardization does not amplify near-constant features.
MIN_STD = 0.15


class GatedAttention:
    """Bag classifier that encodes instances and pools them with learned gated attention."""

    def __init__(
        self, mean: np.ndarray, spread: np.ndarray, prior: float, seed: int
    ) -> None:
        """Initialize an untrained network that predicts probability ``prior`` for every bag."""
        rng = np.random.default_rng(seed)

        def init_weights(n_inputs: int, n_outputs: int) -> np.ndarray:
            return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))

        self.mean, self.spread = mean, spread
        self.weights = {
            "encoder": init_weights(len(mean), ENCODING_SIZE),
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "content": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            "gate": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            "attention": init_weights(ATTENTION_SIZE, 1)[:, 0],
            "output": np.zeros(ENCODING_SIZE),
            "output_bias": np.array([np.log(prior / (1 - prior))]),
        }

    @classmethod
    def from_plain(cls, state: dict[str, dict]) -> GatedAttention:
        arrays = {
            name: np.array(entry["values"], entry["type"])
            for name, entry in state.items()
        }
        network = cls(arrays.pop("mean"), arrays.pop("spread"), prior=0.5, seed=0)
        network.weights = arrays
        return network

    def to_plain(self) -> dict[str, dict]:
        """Serialize all arrays to lists that ``from_plain`` can restore losslessly."""
        arrays = {"mean": self.mean, "spread": self.spread, **self.weights}.items()
        return {
            name: {"type": arr.dtype.name, "values": arr.tolist()}
            for name, arr in arrays
        }

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> GatedAttention:
        """Train on bag labels with Adam. If either class is missing, only the prior is learned."""
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        if len(np.unique(labels)) < 2:
            return cls(
                np.zeros(features.shape[1]), np.ones(features.shape[1]), prior, seed
            )
        std = np.maximum(features.std(axis=0), MIN_STD)
        network = cls(features.mean(axis=0, dtype=float), std, prior, seed)

        rng = np.random.default_rng(seed)
        starts = counts_to_offsets(counts)
        first_moment = dict.fromkeys(network.weights, 0.0)
        second_moment = dict.fromkeys(network.weights, 0.0)
        for step in range(1, steps + 1):
            bags = rng.integers(len(labels), size=BAGS_PER_STEP)
            batch = features[concat_ranges(starts[bags], counts[bags])]
            lr = LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in network.gradients(
                batch, counts[bags], labels[bags]
            ).items():
                gradient = gradient + WEIGHT_DECAY * network.weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                scale = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                network.weights[name] -= (
                    lr * first_moment[name] / (1 - 0.9**step) / scale
                )
        return network

    def predict(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's in-bag attention weight."""
        *_, attention, _, probabilities = self._forward(features, counts)
        return probabilities, attention

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag log loss with respect to each weight array."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, probabilities = (
            self._forward(features, counts)
        )
        d_logit = (probabilities - labels) / len(labels)
        d_instance_logit = np.repeat(d_logit, counts) * attention
        logit_diff = encoded @ weights["output"] - np.repeat(
            pooled @ weights["output"], counts
        )
        d_scores = d_instance_logit * logit_diff
        d_gated = np.outer(d_scores, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (1 - encoded**2) * (
            np.outer(d_instance_logit, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_scores @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = counts_to_offsets(counts)[:-1]
        inputs = (features - self.mean) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        # Content and gate are bounded by [-1, 1], so the softmax exponent stays small.
        exp_scores = np.exp((content * gate) @ weights["attention"])
        attention = exp_scores / np.repeat(np.add.reduceat(exp_scores, starts), counts)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probabilities = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return inputs, encoded, content, gate, attention, pooled, probabilities


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
