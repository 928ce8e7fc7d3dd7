"""Dense vector expressions over ``array<float>`` columns.

Scores are computed in double.  Scaling to unit length follows the float32
rules of the stored format: squares in float32, their sum in double, the
square root rounded to float32, and each element divided by it and rounded
to float32.  Spark multiplies two floats in float but divides them in double;
a double quotient rounded to float equals the float32 quotient, so the cast
back gives the float32 result exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("cosine", "dot", "l2")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_metric(metric: str) -> str:
    """Lower-case a metric name; an unknown name is an error."""
    m = (metric or "").strip().lower()
    if m not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return m


def norm32(v: Column | str) -> Column:
    """float32 Euclidean norm: float32 squares summed in double, root to float."""
    v = _col(v)
    sq = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + (x * x).cast("double"))
    return F.sqrt(sq).cast("float")


def is_zero_or_empty(v: Column | str) -> Column:
    """True for an empty array or one whose elements are all 0."""
    v = _col(v)
    return (F.size(v) <= 0) | F.forall(v, lambda x: x == 0)


def l2_normalize(v: Column | str) -> Column:
    """Unit-length copy of a float vector; zero or empty vectors unchanged."""
    v = _col(v)

    def scaled(n: Column) -> Column:
        return F.when(n == 0, v).otherwise(F.transform(v, lambda x: (x / n).cast("float")))

    # The norm is the variable of an outer transform; written into the inner one, it would be summed again for every element.
    return F.when(v.isNotNull(), F.transform(F.array(norm32(v)), scaled)[0])


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double of two vectors of equal length."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def sum_squares(v: Column | str) -> Column:
    """Sum of squares in double."""
    return F.aggregate(
        _col(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance in double of two vectors of equal length."""
    diffs = F.zip_with(
        _col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
