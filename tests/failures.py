"""Fault injection that simulates a job crashing between commits."""

from collections.abc import Callable
from itertools import count
from unittest import mock

from ordermill.runtime import filesystem

SIMULATED_FAILURE_MESSAGE = "staged outage"


def run_with_failure_after_each_commit(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, allowing one commit per attempt. Return the failure count.

    A failed commit has already written its data, so every failure leaves orphaned files behind.
    """
    original_publish = filesystem.publish_text
    for failure_count in count():
        commit_counter = count()

        def publish_only_once(*args, commit_counter=commit_counter):
            if next(commit_counter):
                raise OSError(SIMULATED_FAILURE_MESSAGE)
            original_publish(*args)

        try:
            with mock.patch.object(filesystem, "publish_text", publish_only_once):
                job()
            return failure_count
        except Exception as error:
            if SIMULATED_FAILURE_MESSAGE not in str(error):
                raise
