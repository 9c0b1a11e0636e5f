"""Test the keyed Feistel permutation and lossless shard round trips."""

import random
from pathlib import Path

import numpy as np
import pytest

from lodgewind.llm import queries, shards
from lodgewind.llm.feistel import permute

EOS_TOKEN_ID = 65_535
RNG = random.Random(7)
# Token IDs 0, 10 and 13 are the NUL, LF and CR bytes, which have special meaning in text files.
ROWS = [
    (n, RNG.choices([0, 10, 13, 255, 2573, 40_000], k=n * n % 47)) for n in range(60)
]
ROWS += [ROWS[5], (None, [1, None, 2]), (70, None), (71, list(range(1000)))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    indices = np.arange(size)
    slots = permute(indices, size, key=-3)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permute(slots, size, key=-3, inverse=True), indices)


def test_different_keys_give_uncorrelated_permutations_on_large_domain():
    indices, size = np.arange(20_000), 10**15
    orderings = [indices, permute(indices, size, 0), permute(indices, size, 1)]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.03
    assert np.array_equal(permute(orderings[2], size, 1, inverse=True), indices)


def write(spark, output_dir, partitions, waves):
    encoded = spark.createDataFrame(ROWS, "doc_id long, token_ids array<int>")
    encoded = encoded.selectExpr("*", "1 AS tokens", "2 AS slot").repartition(
        partitions
    )
    options = {"sequence_tokens": 16, "shard_sequences": 20, "waves": waves}
    layout = shards.write_shards(
        encoded, str(output_dir), EOS_TOKEN_ID, key=9, **options
    )
    files = Path(output_dir).glob("shards/*/shard=*/part-*")
    return layout, {
        int(file.parent.name.split("=")[1]): file.read_bytes() for file in files
    }


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    return str(output_dir), *write(spark, output_dir, partitions=3, waves=2)


def test_reading_shards_by_offset_recovers_every_document(spark, written):
    output_dir, layout, shard_bytes = written
    assert [len(shard_bytes[n]) for n in range(len(shard_bytes) - 1)] == [20 * 34] * (
        layout.shards() - 1
    )
    token_stream = []
    for slot in permute(np.arange(layout.sequences()), layout.sequences(), layout.key):
        shard, offset = layout.locate(slot)
        token_stream += np.frombuffer(shard_bytes[shard], "<u2", 16, offset).tolist()
    assert set(token_stream[layout.tokens - 1 :]) == {EOS_TOKEN_ID}

    doc_index = spark.read.parquet(f"{output_dir}/documents").collect()
    actual = [
        (row.doc_id, token_stream[row.first_token :][: row.n_tokens])
        for row in doc_index
    ]
    expected = [
        (n, [*(i for i in ids or [] if i is not None), EOS_TOKEN_ID]) for n, ids in ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert layout.tokens == sum(len(ids) for _, ids in expected)


def test_reading_resumes_from_given_slot(spark, written):
    output_dir, layout, shard_bytes = written
    rows = (
        shards.read_sequences(spark, output_dir, first_slot=47)
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(47, layout.sequences()))
    for row in rows:
        assert row.token_ids == shard_bytes[row.shard][row.byte_offset :][:32]
        assert (
            permute(np.array([row.sequence]), layout.sequences(), layout.key)
            == row.slot
        )


def test_shards_do_not_depend_on_partitions_or_waves(spark, written, tmp_path):
    assert write(spark, tmp_path, partitions=7, waves=1) == written[1:]


def test_rejects_non_empty_output_directory(spark, written):
    with pytest.raises(FileExistsError):
        write(spark, written[0], partitions=1, waves=1)


def test_training_shards_query_lists_every_slot_and_document(
    spark, corpus_dir, corpus_rows
):
    rows = queries.training_shards(spark, corpus_dir).collect()
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == {
        row[0] for row in corpus_rows
    }
