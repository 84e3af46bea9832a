"""Column functions that run on Arrow arrays, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from reelstats.llm.words import slice_bounds


def by_slices(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable:
    """A column function of a text column; ``function`` sees runs of whole texts."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [function(texts.slice(*bounds)) for bounds in slice_bounds(texts)]
            yield pa.concat_arrays(parts) if parts else function(texts)

    return F.arrow_udf(run, returns)
