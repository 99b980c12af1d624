"""Quaternion operations on (w, x, y, z) components, given as Spark columns or as executor-side scalars or arrays."""

import math
from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Component = TypeVar("Component", float, np.ndarray, Column)

IDENTITY_QUATERNION = (1.0, 0.0, 0.0, 0.0)

# Column names for the orientation and the incremental rotation per tick.
ORIENTATION_COLUMNS = ("qw", "qx", "qy", "qz")
ROTATION_COLUMNS = ("dqw", "dqx", "dqy", "dqz")

# Quaternions with a smaller norm cannot be normalised reliably.
MIN_NORM = 1e-6


def multiply(
    left: Sequence[Component], right: Sequence[Component]
) -> tuple[Component, ...]:
    """Compute the Hamilton product."""
    a, b, c, d = left
    w, x, y, z = right
    return (
        a * w - b * x - c * y - d * z,
        a * x + b * w + c * z - d * y,
        a * y - b * z + c * w + d * x,
        a * z + b * y - c * x + d * w,
    )


def unit(w: float, x: float, y: float, z: float) -> tuple[float, ...]:
    """Normalise the quaternion, or return the identity if its norm is below `MIN_NORM`."""
    norm = math.hypot(w, x, y, z)
    return (
        (w / norm, x / norm, y / norm, z / norm)
        if norm >= MIN_NORM
        else IDENTITY_QUATERNION
    )


def segment_products(quaternions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the normalised, ordered product of each segment of a 4 x n array; `starts` holds the segment offsets.

    The product is associative, so this uses a pairwise tree reduction vectorised across all segments.
    """
    quaternions = quaternions / np.linalg.norm(quaternions, axis=0)
    lengths = np.diff(starts, append=quaternions.shape[1])
    active_indices = np.arange(quaternions.shape[1])
    positions = active_indices - np.repeat(starts, lengths)
    remaining = np.repeat(lengths, lengths) - positions
    for level in range(int(lengths.max() - 1).bit_length()):
        stride = 1 << level
        active_indices = active_indices[positions[active_indices] & stride == 0]
        left_indices = active_indices[remaining[active_indices] > stride]
        quaternions[:, left_indices] = multiply(
            quaternions[:, left_indices], quaternions[:, left_indices + stride]
        )
    return quaternions[:, starts]


def yaw() -> Column:
    """Compute the heading from qw, qx, qy and qz, in radians counter-clockwise from the x axis."""
    return F.expr("atan2(2 * (qw * qz + qx * qy), 1 - 2 * (qy * qy + qz * qz))")
