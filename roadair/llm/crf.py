"""Forward-backward inference in a linear-chain conditional random field with binary labels.

The score of a label sequence is the sum of the `emissions` of its positive tokens and the
`couplings` of adjacent positive pairs. With features for the first and last token of a text, this
can represent any 2x2 transition matrix. A coupling of 0 separates texts, so a batch is one chain.
"""

from __future__ import annotations

import math

import numpy as np

# Clipping bound: probabilities saturate beyond it, and products of exponentiated scores stay finite.
MAX_LOG_ODDS = 40.0


def marginals(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise marginals, `P(y[t] = 1)` and `P(y[t - 1] = 1, y[t] = 1)`.

    `couplings[t]` is the pairwise score for tokens `t - 1` and `t`.
    """
    unary, pairwise = (
        np.exp(np.clip(x, -MAX_LOG_ODDS, MAX_LOG_ODDS), dtype=np.float64)
        for x in (emissions, couplings)
    )
    forward = _forward_odds(unary, pairwise)
    backward = _forward_odds(unary[::-1], np.roll(pairwise[::-1], 1))[::-1]
    odds = forward * backward / unary
    prev_forward = np.append(0.0, forward)[:-1]
    joint = pairwise * prev_forward * backward
    return odds / (1 + odds), joint / (1 + prev_forward + backward + joint)


def _forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute `odds[t] = unary[t] * (1 + pairwise[t] * odds[t - 1]) / (1 + odds[t - 1])`.

    The chain is split into blocks so the recurrence can be vectorized across them. A first pass
    multiplies each block's transition matrices to get the exact initial odds of the next block.
    """
    size = len(unary)
    block_size = math.isqrt(size // 32) + 1
    n_blocks = size // block_size + 1
    unary, pairwise = (
        np.resize(x, (n_blocks, block_size)).T.copy() for x in (unary, pairwise)
    )

    negative, positive = np.repeat(np.eye(2)[:, :, None], n_blocks, axis=2)
    for step in range(block_size):
        negative, positive = negative + positive, unary[step] * (
            negative + pairwise[step] * positive
        )
        scale = 1 / negative[0]
        negative *= scale
        positive *= scale
    initial_odds = [0.0]
    for a, b, c, d in zip(*positive.tolist(), *negative.tolist()):
        initial_odds.append((a + b * initial_odds[-1]) / (c + d * initial_odds[-1]))

    odds = np.empty((block_size, n_blocks))
    previous = np.array(initial_odds[:-1])
    for step in range(block_size):
        odds[step] = previous = (
            unary[step] * (1 + pairwise[step] * previous) / (1 + previous)
        )
    return odds.T.ravel()[:size]
