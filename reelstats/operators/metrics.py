"""Row counts of a write, gathered while it runs.

``observe`` attaches named aggregates to a plan; Spark computes them in the
same pass as the action (a write here) and hands them to the driver when it
finishes, so reporting the rows written costs no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` with an observed row count; read ``obs.get["rows"]`` after the action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
