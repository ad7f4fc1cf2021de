"""One incremental pass of the whole pipeline: land the files that arrived,
advance every feed's validated table from its new bronze rows, and refresh
the gold decisions.  Run it on a schedule (or back to back) for a
continuously updated decision table; each step resumes from its own
checkpoint, so a stopped pass can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eligo import feeds
from eligo.plans import gold
from eligo.plans.decisions import AS_OF
from eligo.sources import bronze, fs, versioned
from eligo.streaming import landing
from eligo.streaming import silver as silver_stream


def validated_tables(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    return {f.name: silver_stream.read_table(spark, f, f"{work}/silver") for f in feeds.FEEDS}


def run_once(spark: SparkSession, landing_dir: str, work: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Land, validate and decide everything that arrived since the last pass;
    returns the gold decision table."""
    landing.stream_land(spark, landing_dir, f"{work}/bronze", f"{work}/landing_rejects",
                        f"{work}/checkpoints/landing")
    for feed in feeds.FEEDS:
        store = bronze.store_path(f"{work}/bronze", feed)
        if fs.exists(spark, store):
            silver_stream.run(spark, feed, store, f"{work}/silver")
    done = versioned.versions(spark, f"{work}/gold")
    run_id = (done[-1] + 1) if done else 1
    return gold.refresh(spark, validated_tables(spark, work), f"{work}/gold", run_id, as_of)
