"""SQL expressions for class probability arrays, where index ``i`` corresponds to ``labels[i]``."""

from collections.abc import Sequence

from flowlens.functions.numbers import is_null_or_non_finite
from flowlens.functions.sql import literal

REVIEW_THRESHOLD = 0.6


def is_valid_probability_vector(probabilities: str, n_classes: int) -> str:
    """Check whether the array has exactly one finite value per class. The result is never null."""
    has_non_finite = " OR ".join(
        is_null_or_non_finite(f"{func}({probabilities})")
        for func in ("array_min", "array_max")
    )
    has_null = f"get(sort_array({probabilities}), 0) IS NULL"
    return f"(size({probabilities}) <=> {n_classes} AND NOT ({has_non_finite} OR {has_null}))"


def confidence(probabilities: str) -> str:
    return f"array_max({probabilities})"


def argmax_label(probabilities: str, labels: Sequence[str]) -> str:
    """Return the label with the highest probability, breaking ties by lowest index."""
    position = f"array_position({probabilities}, {confidence(probabilities)})"
    return f"get({literal(list(labels))}, int({position}) - 1)"


def to_probability_map(probabilities: str, labels: Sequence[str]) -> str:
    """Convert the array to a map from label to probability."""
    return f"map_from_arrays({literal(list(labels))}, {probabilities})"


def needs_review(score: str, threshold: float = REVIEW_THRESHOLD) -> str:
    """Check whether a confidence is finite and strictly below the threshold. Never null; allows predicate pushdown."""
    return f"({score} < {literal(threshold)} AND {score} > double('-inf') AND {score} IS NOT NULL)"
