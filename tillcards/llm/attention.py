"""Multiple instance learning classifier with attention pooling.

Implements the gated attention network from Ilse, Tomczak and Welling, "Attention-based Deep Multiple
Instance Learning" (2018). All instances are stored in one matrix, where bag `b` spans rows
`offsets[b]:offsets[b + 1]`. Bags must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillcards.llm.learning import Adam, Shapes, Weights, sigmoid
from tillcards.llm.words import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

HIDDEN_DIM = 32
ATTENTION_DIM = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model with weights `flat` and training mean `centre` for centring inputs."""

    centre: np.ndarray
    flat: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> GatedAttention:
        """Train on bags with labels in [0, 1]. With no bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        weights = Weights.of(_param_shapes(instances.shape[1]))
        for matrix in (weights.encoder, weights.content, weights.gate, weights.attend):
            matrix[:] = rng.normal(0, len(matrix) ** -0.5, matrix.shape)
        model = cls(instances.sum(axis=0) / max(len(instances), 1), weights.flat)
        optimizer = Adam(model.flat)
        for step in range(steps if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=BAGS_PER_STEP)
            bag_sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            batch = instances[concat_ranges(offsets[bag_ids], bag_sizes)]
            gradient = model.gradient(
                batch, lengths_to_offsets(bag_sizes), labels[bag_ids]
            )
            optimizer.step(
                gradient + WEIGHT_DECAY * model.flat, LEARNING_RATE * (1 - step / steps)
            )
        return model

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight."""
        return self._forward(instances - self.centre, offsets)[:2]

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        shapes = _param_shapes(len(self.centre))
        inputs = instances - self.centre
        weights = Weights.of(shapes, self.flat)
        grads = Weights.of(shapes, np.zeros_like(self.flat))
        probs, attention, encoded, content, gate, pooled = self._forward(
            inputs, offsets
        )
        bag_ids = lengths_to_segment_ids(np.diff(offsets))

        d_logits = (probs - labels) / len(labels)
        grads.output[:], grads.output_bias[:] = d_logits @ pooled, d_logits.sum()
        weighted_d_logits = d_logits[bag_ids] * attention
        d_scores = weighted_d_logits * ((encoded - pooled[bag_ids]) @ weights.output)
        grads.attend[:] = d_scores @ (content * gate)
        d_gated = np.outer(d_scores, weights.attend)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        grads.content[:], grads.gate[:] = encoded.T @ d_content, encoded.T @ d_gate
        d_encoded = np.outer(weighted_d_logits, weights.output)
        d_encoded += d_content @ weights.content.T + d_gate @ weights.gate.T
        d_encoded *= 1 - encoded**2
        grads.encoder[:], grads.encoder_bias[:] = inputs.T @ d_encoded, d_encoded.sum(
            axis=0
        )
        return grads.flat

    def _forward(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = Weights.of(_param_shapes(len(self.centre)), self.flat)
        bag_ids = lengths_to_segment_ids(np.diff(offsets))
        starts = offsets[:-1]
        encoded = np.tanh(inputs @ weights.encoder + weights.encoder_bias)
        content = np.tanh(encoded @ weights.content)
        gate = sigmoid(encoded @ weights.gate)
        scores = (content * gate) @ weights.attend
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probs = sigmoid(pooled @ weights.output + weights.output_bias)
        return probs, attention, encoded, content, gate, pooled


def _param_shapes(num_features: int) -> Shapes:
    return {
        "encoder": (num_features, HIDDEN_DIM),
        "encoder_bias": (HIDDEN_DIM,),
        "content": (HIDDEN_DIM, ATTENTION_DIM),
        "gate": (HIDDEN_DIM, ATTENTION_DIM),
        "attend": (ATTENTION_DIM,),
        "output": (HIDDEN_DIM,),
        "output_bias": (1,),
    }
