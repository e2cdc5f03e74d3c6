"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """A required table, column, model or setting is missing or invalid."""


class TrainingDataError(ValueError):
    """The data is unsuitable for training, for example because a class has no samples."""
