"""Response curves of an event's effect over the months since it happened.

For magnitude ``m``, lag ``L`` (months to half effect) and ``t`` months since
the event, every curve is 0 for ``t < 0``; for ``t >= 0``:

sigmoid      m / (1 + exp(-steepness * (t - L)))   half effect at L
linear       m * t / L while t < L, then m         (m at once when L = 0)
exponential  m * (1 - exp(-3 t / L))               (m at once when L = 0)
immediate    m
"""

from pyspark.sql import Column, functions as F

SHAPES = ("sigmoid", "linear", "exponential", "immediate")
DEFAULT_STEEPNESS = 0.5


def sigmoid_effect(m: Column, lag: Column, t: Column, steepness: float = DEFAULT_STEEPNESS) -> Column:
    """Sigmoid effect at ``t``; 0 before the event."""
    return F.when(t >= 0, m / (1.0 + F.exp(-steepness * (t - lag)))).otherwise(F.lit(0.0))


def response(shape: Column, m: Column, lag: Column, t: Column,
             steepness: float = DEFAULT_STEEPNESS) -> Column:
    """Effect of the named shape; an unknown shape name gives the immediate response."""
    linear = F.when((lag <= 0) | (t >= lag), m).otherwise(m * t / lag)
    exponential = F.when(lag <= 0, m).otherwise(m * (1.0 - F.exp(-3.0 * t / lag)))
    value = (F.when(shape == "sigmoid", m / (1.0 + F.exp(-steepness * (t - lag))))
             .when(shape == "linear", linear)
             .when(shape == "exponential", exponential)
             .otherwise(m))
    return F.when(t >= 0, value).otherwise(F.lit(0.0))
