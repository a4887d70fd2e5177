"""Isotonic calibration: turning raw scores into shares of positive labels."""

from __future__ import annotations

import numpy as np


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing fit to ``positives / totals`` over ascending scores.

    Neighbouring blocks whose shares fall are pooled until none does.  Each block
    gives its first and last score as knots, so values between blocks are
    interpolated.  Shares are smoothed by half a label of either kind, which
    keeps blocks of few labels off 0 and 1.
    """
    blocks: list[list[float]] = []
    for score, positive, total in zip(scores, positives, totals, strict=True):
        blocks.append([positive, total, score, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            positive, total, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + positive, blocks[-1][1] + total, blocks[-1][2], last]
    x = np.array([s for b in blocks for s in (b[2], b[3])])
    y = np.maximum.accumulate(np.array([(b[0] + 0.5) / (b[1] + 1) for b in blocks for _ in (0, 1)]))
    return x, y


def calibrated(scores: np.ndarray, knots: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shares for raw scores."""
    return np.interp(scores, *knots)
