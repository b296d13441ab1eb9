"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Run `job` on each item concurrently and return the completed futures.

    Exceptions are captured in the corresponding future rather than raised.
    """
    # Wrap each call separately so every thread gets its own copy of the caller's local properties.
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        return [pool.submit(inherit_properties(job), item) for item in items]
