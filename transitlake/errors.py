"""Exceptions that let callers distinguish library errors from cluster failures."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Extracts the reason from a failed job's message, raised by `raise_error` or by Python in a task.
_REJECTION_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] ((?s:.*?)) SQLSTATE|\bRejectedInput: (.*)"
)


class TransitLakeError(Exception):
    """Base class for errors raised by this library."""


class RejectedInput(TransitLakeError):
    """The input data is malformed or incomplete. Retrying won't help until it is corrected."""


class UsageError(TransitLakeError):
    """A required argument or setting is missing or invalid."""


class MissingStage(TransitLakeError):
    """A layer, table or manifest that an upstream stage should have written is missing."""


@contextmanager
def rejecting_bad_input() -> Iterator[None]:
    """Re-raise Spark job failures caused by the library's validation checks as `RejectedInput`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = _REJECTION_PATTERN.search(str(error))
        if match is None:
            raise
        raise RejectedInput(match.group(match.lastindex)) from error
