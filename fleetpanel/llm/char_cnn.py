"""A small character-level CNN that distinguishes secrets from ordinary strings.

Each candidate string is split into overlapping frames, each wrapped in the candidate's surrounding
context. A single convolution runs over a frame's character embeddings. Max pooling over the frame
and mean pooling over the candidate's characters produce the frame's logit, and a candidate's score
is the maximum over its frames.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetpanel.llm import ragged
from fleetpanel.llm.fitting import sigmoid

# Characters per frame: left context, candidate string and right context.
BEFORE, BODY, AFTER = 20, 32, 8
_FRAME_LENGTH = BEFORE + BODY + AFTER
_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 24
_CONV_OUTPUT_LENGTH = _FRAME_LENGTH - _KERNEL + 1

# Token ids are ASCII codes (127 for non-ASCII bytes), offset by 128 inside the candidate.
_CONTEXT_BYTE_MAP = bytes(min(code, 127) for code in range(256))
_CANDIDATE_BYTE_MAP = bytes(code + 128 for code in _CONTEXT_BYTE_MAP)

StringInContext = tuple[bytes, bytes, bytes]


def build_frames(
    candidates: Sequence[StringInContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Split each (before, string, after) into frames; return the frames and per-string offsets."""
    frames, counts = [], []
    for before, value, after in candidates:
        left = before[-BEFORE:].translate(_CONTEXT_BYTE_MAP).rjust(BEFORE, b"\0")
        right, body = after[:AFTER].translate(_CONTEXT_BYTE_MAP), value.translate(
            _CANDIDATE_BYTE_MAP
        )
        starts = [*range(0, len(body) - BODY, BODY - _KERNEL), max(len(body) - BODY, 0)]
        frames += [
            (left + body[i : i + BODY] + right).ljust(_FRAME_LENGTH, b"\0")
            for i in starts
        ]
        counts.append(len(starts))
    return np.frombuffer(b"".join(frames), np.uint8).reshape(
        -1, _FRAME_LENGTH
    ), ragged.lengths_to_offsets(counts)


class CharCnn(NamedTuple):
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> CharCnn:
        """Initialize random weights, seeding the embeddings with character-class indicators."""
        embedding = rng.normal(0, 0.3, (256, _EMBEDDING))
        class_checks = (str.islower, str.isupper, str.isdigit)
        embedding[:, :3] = [
            [check(chr(code % 128)) for check in class_checks] for code in range(256)
        ]
        embedding[:128, :3] = 0
        kernel = rng.normal(0, 0.2, (_KERNEL * _EMBEDDING, _FILTERS))
        output = rng.normal(0, 0.1, 2 * _FILTERS)
        params = embedding, kernel, np.zeros(_FILTERS), output, np.zeros(1)
        return cls(*(param.astype(np.float32) for param in params))

    def _forward(self, frames: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the frame logits, then the intermediate values (position-major until pooling)."""
        token_ids = np.lib.stride_tricks.sliding_window_view(frames.T, _KERNEL, axis=0)
        inputs = self.embedding.take(token_ids, axis=0).reshape(
            -1, _KERNEL * _EMBEDDING
        )
        hidden = np.maximum(inputs @ self.kernel + self.kernel_bias, 0)
        hidden = hidden.reshape(_CONV_OUTPUT_LENGTH, len(frames), _FILTERS)
        pool_weights = (token_ids[:, :, _KERNEL // 2] >= 128).astype(hidden.dtype)
        pool_weights /= np.maximum(pool_weights.sum(axis=0), 1)
        pooled = np.hstack(
            [hidden.max(axis=0), np.einsum("pn,pnf->nf", pool_weights, hidden)]
        )
        return (
            pooled @ self.output + self.output_bias,
            token_ids,
            inputs,
            hidden,
            pool_weights,
            pooled,
        )

    def gradients(self, frames: np.ndarray, labels: np.ndarray) -> CharCnn:
        """Compute the gradient of the mean log loss with respect to each weight."""
        logits, token_ids, inputs, hidden, pool_weights, pooled = self._forward(frames)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_max, grad_mean = np.hsplit(grad_logits[:, None] * self.output, 2)
        max_mask = np.arange(_CONV_OUTPUT_LENGTH)[:, None, None] == hidden.argmax(
            axis=0
        )
        grad_hidden = (max_mask * grad_max + pool_weights[:, :, None] * grad_mean) * (
            hidden > 0
        )
        grad_hidden = grad_hidden.reshape(-1, _FILTERS)
        grad_inputs = (grad_hidden @ self.kernel.T).reshape(-1, _EMBEDDING)
        token_ids = token_ids.ravel().astype(np.intp)
        return CharCnn(
            np.column_stack(
                [np.bincount(token_ids, grad, 256) for grad in grad_inputs.T]
            ),
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def log_odds(self, candidates: Sequence[StringInContext]) -> np.ndarray:
        frames, offsets = build_frames(candidates)
        batches = np.array_split(frames, len(frames) // 128 + 1)
        logits = np.concatenate([self._forward(batch)[0] for batch in batches])
        return ragged.reduce_runs(np.maximum, logits, offsets).astype(np.float64)


def train(
    candidates: Sequence[StringInContext],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> CharCnn:
    """Train with Adam and linear learning rate decay, using one random frame per sampled string."""
    rng = np.random.default_rng(seed)
    model = CharCnn.random(rng)
    frames, offsets = build_frames(candidates)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=batch_size)
        batch = frames[rng.integers(offsets[indices], offsets[indices + 1])]
        gradients = model.gradients(batch, labels[indices].astype(np.float32))
        learning_rate = (
            0.02 * (1 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return model
