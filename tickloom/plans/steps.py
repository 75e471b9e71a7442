"""Run job steps with retries, skipping those that have already completed."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from tickloom.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step, and the delay between attempts."""

    count: int = 2
    delay: timedelta = timedelta(minutes=5)


DEFAULT_RETRY_POLICY = RetryPolicy()
NO_DELAY_RETRY_POLICY = RetryPolicy(delay=timedelta(0))


@dataclass(frozen=True)
class StepRunner:
    """Executes the steps of one run, writing a completion marker to ``folder`` for each."""

    spark: SparkSession
    folder: str
    retries: RetryPolicy = DEFAULT_RETRY_POLICY

    def run(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action``, which must be idempotent, unless this run already completed the step."""
        marker = f"{self.folder}/{name}"
        if files.exists(self.spark, marker):
            logger.info("step %s was finished before", name)
            return
        for retries_left in reversed(range(self.retries.count + 1)):
            try:
                action()
                break
            except Exception:
                if not retries_left:
                    raise
                logger.exception(
                    "step %s failed; trying again in %s", name, self.retries.delay
                )
                time.sleep(self.retries.delay.total_seconds())
        files.touch(self.spark, marker)
        logger.info("step %s is finished", name)
