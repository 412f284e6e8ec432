"""Session settings and the shared work folder.

Jobs that must write intermediate data (staged upload batches, streaming checkpoints,
copies) put it under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
read from the running session. Only a session that runs in a single local process may do
without that setting; it then gets a temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a batch job over the donation tables wants regardless of cluster size:
# adaptive execution (runtime partition coalescing, skew-join splitting, broadcast only
# when a side measures small) and a fixed session time zone.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "gleaner",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Target bytes per shuffle partition and per input split on a large cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for a job that reads about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at one per :data:`PARTITION_BYTES` of input (at least two
    per core), so the largest shuffles (claims, by listing or recipient) stay near that
    size per task and spill little; adaptive execution then coalesces the small
    shuffles of aggregated rows. Input splits get the same target size.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
    }


def broadcast_limit(spark: SparkSession) -> int:
    """Up to how many bytes adaptive execution broadcasts a side of a join; 0 if it never does."""
    limit = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    limit = limit or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"\s*(-?\d+)\s*([kmgtp]?)b?\s*", limit.lower()).groups()
    return max(0, int(number)) * 1024 ** " kmgtp".index(unit or " ")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Read from the running session: the context's checkpoint folder (set from that
    setting at start-up, or later with ``setCheckpointDir``), else the setting itself. If
    neither is set, a local session gets a temporary folder and a cluster an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gleaner-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gleaner/{purpose}-{uuid.uuid4().hex}"
