"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.batches import expand_ranges

BLOCK_TOKENS = 256

_EPSILON = 1e-12


class SequenceBatch:
    """A batch of concatenated token sequences; sequence ``i`` is ``bounds[i]:bounds[i + 1]``.

    Sequences are split into blocks that advance in lockstep, one token per step, each from a uniform initial message.
    A block's final message then propagates into the next block, correcting its messages until they converge to within
    rounding error. The effect of the initial message decays quickly, so even a very long sequence takes few steps,
    and each token costs one vector-matrix product.
    """

    def __init__(self, bounds: np.ndarray, block_tokens: int = BLOCK_TOKENS) -> None:
        self._bounds = bounds
        self._block_tokens = block_tokens

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's marginal label probabilities, given emission and transition scores."""
        _, _, forward, backward = self._messages(scores, transitions)
        return _normalise_rows(forward * backward)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``marginals`` and the expected count of each label transition."""
        emit, trans, forward, backward = self._messages(scores, transitions)
        positions = np.setdiff1d(np.arange(len(scores)), self._bounds)
        alpha = forward[positions - 1]
        weighted_beta = emit[positions] * backward[positions]
        weighted_beta /= np.einsum("ij,ij->i", alpha @ trans, weighted_beta)[:, None]
        return _normalise_rows(forward * backward), alpha.T @ weighted_beta * trans

    def _messages(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emit = np.exp(
            np.maximum(
                scores - np.asfortranarray(scores).max(axis=1, keepdims=True), -200
            )
        )
        trans = np.exp(transitions - transitions.max())
        forward = _normalise_rows(self._arriving(emit, trans, self._bounds) * emit)
        backward = self._arriving(
            emit[::-1].copy(), trans.T, len(emit) - self._bounds[::-1]
        )[::-1]
        return emit, trans, forward, backward

    def _arriving(
        self, emit: np.ndarray, trans: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each token's incoming message from the preceding tokens in its sequence."""
        n_blocks = -(-np.diff(bounds) // self._block_tokens)
        sequence_idx, block_idx = expand_ranges(np.zeros_like(n_blocks), n_blocks)
        pos = bounds[sequence_idx] + block_idx * self._block_tokens
        has_predecessor = np.ones(len(emit) + 1, bool)
        has_predecessor[bounds] = False

        incoming = np.ones((len(emit) + 1, len(trans)))
        messages, step = incoming[pos], 0
        while len(pos):
            messages = _normalise_rows(messages * emit.take(pos, axis=0) @ trans)
            pos = pos + 1
            step = step + 1
            is_active = has_predecessor[pos]
            if step >= self._block_tokens:
                is_active &= (
                    np.abs(messages - incoming.take(pos, axis=0)) > _EPSILON * messages
                ).any(axis=1)
            if not is_active.all():
                messages = messages.compress(is_active, axis=0)
                pos = pos[is_active]
            incoming[pos] = messages
        return incoming[:-1]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows * (1 / (rows @ np.ones(rows.shape[1])))[:, None]
