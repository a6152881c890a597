"""Least squares over any number of rows.

Spark sums the products of all pairs of terms, so one row of sums for each
group reaches the program, which solves the equations. Sums can be added and
subtracted: all groups but one are the total minus that one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Summed products of a constant and the terms with one another, and with the response."""

    products: np.ndarray
    response: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products, self.response + other.response)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.products - other.products, self.response - other.response)

    @property
    def n_rows(self) -> int:
        return int(self.products[0, 0])

    def solve(self, ridge: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the constant and the terms, and whether the rows leave each of them open.

        ``ridge`` draws the coefficients of the terms toward 0, as that many rows would.
        """
        matrix = self.products.astype(float) + np.diag([0.0] + [ridge] * (len(self.response) - 1))
        scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
        values, vectors = np.linalg.eigh(matrix / np.outer(scale, scale))
        known = values > 1e-11
        right = self.response.astype(float) / scale
        found = vectors[:, known] @ ((vectors[:, known].T @ right) / values[known]) / scale
        # A term that takes part in a combination of terms which is zero in every row has no single coefficient.
        return found, np.abs(vectors[:, ~known]).max(axis=1, initial=0.0) > 1e-5


def moments(rows: DataFrame, response: str, terms: Sequence[str], group: Column | None = None) -> dict[int, Moments]:
    """The sums of each ``group`` of rows, of which there must be few. No column may hold NULL.

    Decimal columns give exact sums, whatever the order of the rows.
    """
    columns = [F.lit(1), *(F.col(f"`{t}`") for t in terms)]
    size = len(columns)
    upper = np.triu_indices(size)
    sums = [F.sum(columns[i] * columns[j]) for i, j in zip(*upper)] + [F.sum(c * F.col(response)) for c in columns]
    found = {}
    grouped = rows.groupBy((F.lit(0) if group is None else group).alias("_group"))
    for row in grouped.agg(*(s.alias(f"_s{i}") for i, s in enumerate(sums))).collect():
        products = np.zeros((size, size), dtype=object)
        products[upper] = products.T[upper] = row[1:-size]
        found[row[0]] = Moments(products, np.array(row[-size:], dtype=object))
    return found
