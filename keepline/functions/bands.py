"""Binning of numeric columns into ordered, labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keepline.functions.sql_text import quote_name, sql_double


@dataclass(frozen=True)
class Bands:
    """Bins ``column`` by ``edges``. A value equal to an edge belongs to the upper band.

    Nulls and values below ``minimum`` go into an extra final band labelled ``rest_label``.
    """

    column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    minimum: float | None = None
    rest_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                f"Bands of {self.column} need rising edges and one more label than edges"
            )

    def number(self) -> Column:
        """Return the 1-based band index."""
        value = quote_name(self.column)
        in_range = (
            f"{value} is not null"
            if self.minimum is None
            else f"{value} >= {self.minimum}"
        )
        return expr(
            f"if({in_range}, {self._edges_reached()} + 1, {len(self.labels) + 1})"
        )

    def unbounded_number(self) -> Column:
        """Return the 1-based band index, ignoring ``minimum`` and preserving nulls."""
        return expr(f"{self._edges_reached()} + 1")

    def _edges_reached(self) -> str:
        return " + ".join(
            f"int({quote_name(self.column)} >= {sql_double(edge)})"
            for edge in self.edges
        )


def count_bands(column: str, zero_label: str, one_label: str, many_label: str) -> Bands:
    """Create bands for event counts of 0, 1, and 2 or more. Null and negative counts are ``Unknown``."""
    return Bands(
        column,
        (1, 2),
        (zero_label, one_label, many_label),
        minimum=0,
        rest_label="Unknown",
    )
