"""Exception types that callers can handle separately."""


class JobError(Exception):
    """Base class for job failures. The message explains the cause to the operator."""


class MissingColumnsError(JobError, ValueError):
    """An input is missing required columns."""


class TooManyRowsError(JobError, ValueError):
    """A table expected to be small, such as a model or the scenario list, exceeds its row limit."""


class UnknownScenarioError(JobError, ValueError):
    """The requested scenario is not defined in the scenarios table."""


class InsufficientDataError(JobError, ValueError):
    """The training data is insufficient to fit the model, for example because a class is missing."""


class ModelNotFoundError(JobError, LookupError):
    """No complete saved model exists; one must be trained first."""


class ModelIntegrityError(JobError, RuntimeError):
    """A saved model is corrupt, modified or missing its checksums, and must not be used."""


class NoCompletedRunError(JobError, LookupError):
    """The output directory contains no scored borrowers to query."""


class MissingCheckpointDirError(JobError, RuntimeError):
    """No shared checkpoint directory is configured for the cluster."""
