"""How evenly a query's shuffles load its tasks, read from Spark's event log."""

import json
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path


def measure_max_shuffle_reads(spark, data_dir: str, queries) -> Counter:
    """Per query, the most shuffled rows that any one of its tasks received."""
    tag = uuid.uuid4().hex

    def run(query) -> None:
        spark.sparkContext.setLocalProperty(tag, query.__name__)
        query(spark.newSession(), data_dir).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run, queries))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    owners, largest = {}, Counter()
    [log_file] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with log_file.open() as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerJobStart" and tag in event["Properties"]:
                owners |= dict.fromkeys(event["Stage IDs"], event["Properties"][tag])
            elif (
                event["Event"] == "SparkListenerTaskEnd" and event["Stage ID"] in owners
            ):
                received = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                largest |= {owners[event["Stage ID"]]: received}
    return largest
