"""SQL expressions for numbers that may be null, NaN or infinite."""


def is_finite(number: str) -> str:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return f"(abs(double({number})) < double('inf'))"


def is_null_or_non_finite(number: str) -> str:
    """Return true for null, NaN and +/-infinity. The result is never null."""
    return f"({is_finite(number)} IS NOT TRUE)"


def finite_or_default(number: str, default: str = "NULL") -> str:
    """Return the number as a double if it is finite, otherwise ``default``."""
    return f"if({is_finite(number)}, double({number}), {default})"


def invalid_value_kind(number: str) -> str:
    """Classify an invalid value as 'null', 'nan', 'inf' or '-inf'. Return null for a finite number."""
    return (
        f"CASE WHEN {number} IS NULL THEN 'null' WHEN isnan({number}) THEN 'nan' "
        f"WHEN {number} = double('inf') THEN 'inf' WHEN {number} = double('-inf') THEN '-inf' END"
    )


def safe_divide(numerator: str, denominator: str, default: str = "0D") -> str:
    """Return the quotient as a double, or ``default`` if the denominator is zero."""
    return f"if(({denominator}) = 0, {default}, try_divide(double({numerator}), double({denominator})))"


def to_float32(number: str) -> str:
    """Cast to the nearest 32-bit float, or return null if the result is not finite."""
    return f"if({is_finite(f'float({number})')}, float({number}), NULL)"


def to_float32_saturating(finite_number: str) -> str:
    """Cast a finite number to a 32-bit float, clamping it to avoid overflow."""
    return f"float(greatest(-3.4e38D, least(3.4e38D, {finite_number})))"


def clip(number: str, low: float, high: float) -> str:
    """Clamp the number to ``[low, high]``, preserving nulls."""
    return f"CASE WHEN {number} < {low} THEN {low}D WHEN {number} > {high} THEN {high}D ELSE {number} END"


def hash_to_uniform(key: str) -> str:
    """Hash the key to a pseudo-random number between 0 and 1 that is deterministic across task retries."""
    return f"(xxhash64({key}) / pow(2, 64) + 0.5D)"


def bin_index(number: str, low: str, high: str, n_bins: str | int) -> str:
    """Return the 0-based equal-width bin index. The last bin includes ``high``; a zero-width range has one bin."""
    position = f"try_divide({number} - {low}, {high} - {low}) * {n_bins}"
    return f"if({low} = {high}, 0, int(least({n_bins} - 1, floor({position}))))"


def round_to_significant_bits(number: str, n_bits: int) -> str:
    """Round the number to ``n_bits`` significant bits using Veltkamp splitting.

    Rounding preserves order and yields at most ``2 ** (n_bits + 11)`` distinct results, so it can bucket values of
    unknown range, and is much faster than a logarithm.
    """
    clamped = f"greatest(-1e290D, least(1e290D, double({number})))"
    scaled = f"({clamped} * {2 ** (53 - n_bits) + 1}D)"
    return f"({scaled} - ({scaled} - {clamped}))"
