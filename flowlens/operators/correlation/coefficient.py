"""Coefficient formula shared by the Pearson and Spearman correlations."""

from flowlens.functions.numbers import clip


def correlation_coefficient(products: str, squares_a: str, squares_b: str) -> str:
    """Build the SQL for the correlation of ``feature_a`` and ``feature_b`` from sums of centred products."""
    ratio = clip(
        f"try_divide({products}, sqrt({squares_a}) * sqrt({squares_b}))", -1, 1
    )
    return f"CASE WHEN {squares_a} > 0 AND {squares_b} > 0 THEN if(feature_a = feature_b, 1D, {ratio}) END"
