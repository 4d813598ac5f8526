"""Exceptions that jobs raise to their callers."""


class FlowLensError(Exception):
    """Base class of every error raised by this package."""


class SettingError(FlowLensError, ValueError):
    """A parameter or a Spark setting is missing or out of range."""


class DataError(FlowLensError, ValueError):
    """Input data is missing, empty or not structured as the job expects."""


class ArtifactError(FlowLensError):
    """A model or one of its artifacts is missing, empty or corrupt."""


def require_positive(count: int, item_name: str) -> None:
    if count < 1:
        raise SettingError(f"The number of {item_name} must be positive, got {count}.")
