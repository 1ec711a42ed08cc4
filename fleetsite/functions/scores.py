"""Trust scores for reports, and charger viability scores for their location and hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, least, lit, when

from fleetsite.functions.numeric import as_column, safe_divide


@dataclass(frozen=True)
class TrustRule:
    """A data quality rule: a SQL condition that flags a report, and the resulting trust penalty."""

    name: str
    condition: str
    penalty: float

    def fires(self) -> Column:
        """Return true where the condition holds. A null result does not count as a violation."""
        return coalesce(expr(self.condition), lit(False))


# Default rules, in the order their penalties are subtracted.
TRUST_RULES = (
    TrustRule("zero_coordinate", "latitude = 0 OR longitude = 0", 0.3),
    TrustRule("bad_speed", "speed_kmh IS NULL OR speed_kmh < 0", 0.2),
    TrustRule("no_bearing", "bearing IS NULL", 0.1),
)


@dataclass(frozen=True)
class Weights:
    """Weights of density and trust in the viability score, and the score's upper bound."""

    density: float = 0.7
    trust: float = 0.3
    cap: float = 1.0


DEFAULT_WEIGHTS = Weights()


def trust_score(rules: Sequence[TrustRule] = TRUST_RULES) -> Column:
    """Return 1 minus the penalties of all rules that fire."""
    score = lit(1.0)
    for rule in rules:
        score -= when(rule.fires(), rule.penalty).otherwise(0.0)
    return score


def normalized_density(density: Column | str, max_density: Column | str) -> Column:
    """Scale density to [0, 1] relative to the maximum. Return 0 if there is no traffic at all."""
    return safe_divide(density, max_density)


def ev_viability_prob(
    density_score: Column | str, trust: Column | str, weights: Weights = DEFAULT_WEIGHTS
) -> Column:
    """Return the weighted sum of normalized density and trust, capped at ``weights.cap``."""
    weighted_sum = (
        as_column(density_score) * weights.density + as_column(trust) * weights.trust
    )
    return when(weighted_sum.isNotNull(), least(weighted_sum, lit(weights.cap)))
