"""User-correctable errors: invalid input, invalid settings and unknown names."""


class RoutelintError(Exception):
    """Base class for all routelint errors."""


class InputError(RoutelintError):
    """A table is missing, lacks a column or is otherwise invalid."""


class SettingError(RoutelintError):
    """A parameter or Spark setting is missing or invalid."""


class UnresolvedJobError(RoutelintError):
    """A workflow job has no data version or no review session."""
