import numpy as np
import pyarrow as pa
import pytest

from weirlake.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRouter, pack, unpack
from weirlake.llm.words import TokenizedTexts, block_slices


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_pack_unpack_round_trip(count):
    rng = np.random.default_rng(count)
    records = np.stack(
        [rng.integers(-(2**63), 2**63, count), rng.integers(0, 300, count)]
    )
    assert np.array_equal(unpack(pack(records), 2), records)


def test_multi_stage_shuffle_routes_records_to_correct_bucket(vast):
    router = ShuffleRouter.to(vast, buckets=20, fields=2)

    def emit_shuffle_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield router.send(np.stack([ids % 20, ids]), int(ids[0]))

    def summarize_bucket(records):
        return pa.record_batch(
            {"buckets": [len(set(records[0]))], "total": [records[1].sum()]}
        )

    shuffle_blocks_df = vast.range(400).mapInArrow(
        emit_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    summaries = router.receive(
        shuffle_blocks_df, summarize_bucket, "buckets long, total long"
    ).collect()
    assert sorted(summaries) == [
        (1, sum(range(bucket, 400, 20))) for bucket in range(20)
    ]


def test_block_slices_do_not_split_texts():
    texts = pa.array(["", "a " * 3_000_000, "b", "c " * 1_500_000, ""])
    blocks = [
        TokenizedTexts.of(texts[block_slice]) for block_slice in block_slices(texts)
    ]
    assert len(blocks) > 1
    assert [size for block in blocks for size in block.sizes] == [
        0,
        3_000_000,
        1,
        1_500_000,
        0,
    ]
