"""Per-visit link and participant counts kept current while participant links stream in.

The links stream is joined to the static participant crosswalk (a
stream-static join, so the crosswalk is never held as streaming state) and
aggregated per (visit type, participant) with Structured Streaming state.
In update mode each micro-batch emits the running count of every pair it
touched; ``foreachBatch`` writes those rows to a folder named by the batch
id, overwriting it if the batch is replayed. Together with the checkpointed
source offsets and state this makes every batch count exactly once across
stops and restarts.

Reading the counts takes, per pair, the latest (largest) running count and
then sums per visit type: link_count is the sum of pair counts, and
participant_count the number of pairs.

For very large link tables set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that the pair state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions import null_if_token

PAIR_COUNTS_SCHEMA = "variant_id bigint, ll_nr bigint, n bigint"


def matched_pairs(links: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Running link counts per (variant_id, ll_nr) for links whose participant code is known.

    ``links`` holds ``PARTICIPANT_ID`` and ``VARIANT_ID`` (streaming or
    static); ``crosswalk`` holds ``participant_id`` and ``ll_nr``. A null
    code never matches, and a code listed twice matches both participants.
    """
    codes = links.select(
        null_if_token("PARTICIPANT_ID").alias("__pid"), F.col("VARIANT_ID").alias("variant_id")
    ).where(F.col("__pid").isNotNull())
    joined = codes.join(crosswalk, F.col("__pid") == F.col("participant_id"), "inner")
    return joined.groupBy("variant_id", "ll_nr").agg(F.count(F.lit(1)).alias("n"))


def start(
    links_stream: DataFrame,
    crosswalk: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the counting query; progress and state live in ``checkpoint``.

    With ``available_now`` the query processes everything present and then
    stops; otherwise it runs on a ``processing_time`` trigger until stopped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("variant_id", "ll_nr", "n").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        matched_pairs(links_stream, crosswalk)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """(variant_id, link_count, participant_count) from the batches written so far."""
    pairs = spark.read.schema(PAIR_COUNTS_SCHEMA + ", batch_id bigint").parquet(output)
    latest = pairs.groupBy("variant_id", "ll_nr").agg(F.max("n").alias("n"))
    return latest.groupBy("variant_id").agg(
        F.sum("n").cast("bigint").alias("link_count"),
        F.count(F.lit(1)).alias("participant_count"),
    )
