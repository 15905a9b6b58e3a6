import numpy as np
from pyspark.sql.functions import spark_partition_id

from kentro.llm import packs


def test_partition_assignment_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(packs, "MAX_LANES", 2)
    shuffle = packs.PackedShuffle(16, ids=np.int64)

    def get_partition_assignments(seed: int) -> dict[int, int]:
        def pack_in_random_order(batches):
            ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
            for chunk in np.array_split(
                np.random.default_rng(seed).permutation(ids), 5
            ):
                yield shuffle.deal(chunk, ids=chunk)

        partitioned_df = shuffle._to_lanes(
            spark.range(0, 400, 1, 4).mapInArrow(pack_in_random_order, shuffle.schema)
        )
        rows = partitioned_df.select("ids", spark_partition_id()).collect()
        return {
            record_id: partition_id
            for ids, partition_id in rows
            for record_id in np.frombuffer(ids, np.int64)
        }

    baseline = get_partition_assignments(0)
    assert len(baseline) == 400 and len(set(baseline.values())) > packs.MAX_LANES
    assert get_partition_assignments(1) == baseline
