"""Numerically stable implementations of the logistic function and its loss."""

import numpy as np


def softplus(margins: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(margins))`` without overflow."""
    return np.logaddexp(0, margins)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-margins))`` without overflow."""
    return np.exp(-softplus(-margins))
