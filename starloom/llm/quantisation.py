"""Integer quantisation of embeddings, so that sums and inner products are exact and reproducible across machines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when

MAX_MAGNITUDE = 2.0**62


def quantise_vector(vector: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantise each element to a long as ``floor(scale * element) + zero_point``.

    Elements that are null or non-finite, or whose scaled magnitude reaches ``MAX_MAGNITUDE``, become null.
    """

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < MAX_MAGNITUDE, floor(scaled) + zero_point)

    return transform(vector, quantise_element)
