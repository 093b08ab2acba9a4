"""Streaming counts: files arriving in pieces, a stop and a restart give the batch result exactly."""

from __future__ import annotations

import os
import shutil

from cohortlake import jobs
from cohortlake.plans.catalogue import Catalogue
from cohortlake.sources import raw
from cohortlake.streaming import variant_counts

from .conftest import as_bag


def test_restart_counts_every_link_once(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    cat = Catalogue(spark, root)
    links = raw.read_all(spark, root, "cat_whowhen")
    source = f"{scratch}/links"
    # Split the link table into six files, in shuffled order, and deliver them in two rounds.
    staged = f"{scratch}/staged"
    links.repartition(6).write.parquet(staged)
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    os.makedirs(source)
    output, checkpoint = f"{scratch}/out", f"{scratch}/state"

    def run():
        stream = (
            spark.readStream.schema(links.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(source)
            .where(f"RELEASE = '{cat.release}'")
        )
        variant_counts.start(stream, cat.crosswalk, output, checkpoint).awaitTermination()

    for name in files[:3]:
        shutil.copy(f"{staged}/{name}", f"{source}/{name}")
    run()
    # Replaying the last finished batch must not count it twice: drop its commit record.
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    for name in files[3:]:
        shutil.copy(f"{staged}/{name}", f"{source}/{name}")
    run()
    got = variant_counts.read_counts(spark, output).collect()
    expected = jobs.count_by_variant(spark, root).collect()
    assert as_bag(got) == as_bag(expected)
