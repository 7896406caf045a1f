"""Exceptions for problems that the user needs to fix."""


class ShelfcastError(Exception):
    """Base class for all exceptions raised directly by this package."""


class SettingsError(ShelfcastError):
    """A parameter or Spark setting is missing or conflicts with another."""


class InputError(ShelfcastError):
    """An input is unreadable, is missing a required column or has duplicate keys."""


class EmptyTrainingSetError(ShelfcastError):
    """The training set has no rows."""


class StoredDataError(ShelfcastError):
    """A stored model, stage or table is incomplete or must not be overwritten."""
