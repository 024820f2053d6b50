"""Check that the permutation is bijective and the sharded token stream can be read back from any slot."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from claimweave.llm import training_order
from claimweave.llm.attempts import write_attempt
from claimweave.llm.tokens import END_ID, Vocabulary
from claimweave.llm.training_order import (
    permute,
    read_layout,
    read_sequences,
    write_shards,
)
from tests.llm.corpus import awkward, to_multiset, frame

OPTIONS = {"key": 7, "sequence_length": 100, "shard_sequences": 900, "waves": 2}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, key=3, inverse=True).tolist() == list(range(size))


def test_permutation_depends_on_key_and_decorrelates_adjacent_values():
    values = np.arange(10_000)
    first = permute(values, len(values), key=1)
    second = permute(values, len(values), key=2)
    assert (first == second).sum() < 10
    assert abs(np.corrcoef(values, first)[0, 1]) < 0.05
    assert abs(np.corrcoef(first[:-1], first[1:])[0, 1]) < 0.05


def test_permutes_huge_range_without_lookup_table():
    size = 3 * 10**17
    values = np.array([0, 1, 3 * 10**17 - 1])
    assert (
        permute(permute(values, size, key=5), size, key=5, inverse=True).tolist()
        == values.tolist()
    )
    with pytest.raises(ValueError, match="must lie"):
        permute(values, 10, key=5)


def read_shard_bytes(output_dir) -> dict[int, bytes]:
    files = Path(output_dir).glob("tokens/*/*/shard=*/part-*")
    return {int(path.parent.name.split("=")[1]): path.read_bytes() for path in files}


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards") / "out")
    return (
        output_dir,
        write_shards(
            frame(spark, awkward(), clashing=True), vocabulary, output_dir, **OPTIONS
        ).collect(),
    )


def test_shards_contain_each_document_exactly_once(spark, written, plain_ids):
    output_dir, index = written
    layout = read_layout(spark, output_dir)
    sequences = np.array(list(read_sequences(output_dir)))
    stream = (
        sequences[permute(np.arange(layout.sequences), layout.sequences, layout.key)]
        .ravel()
        .tolist()
    )
    doc_starts = sorted(
        (row.sequence_id * 100 + row.offset, row.doc_id)
        for row in index
        if row.start == 0
    )
    doc_ends = [position for position, _ in doc_starts[1:]] + [layout.tokens]
    actual = [
        (doc_id, stream[position:end])
        for (position, doc_id), end in zip(doc_starts, doc_ends)
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, plain_ids(text)) for doc_id, text in awkward()
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(row[0] for row in awkward() if row[0] is not None),
    ]
    assert set(stream[layout.tokens :]) == {END_ID}


def test_index_offsets_and_checksums_match_shard_bytes(spark, written):
    output_dir, index = written
    layout = read_layout(spark, output_dir)
    shards = read_shard_bytes(output_dir)
    assert layout.shards > 4
    assert [len(shards[shard]) for shard in range(layout.shards - 1)] == [
        900 * layout.stride
    ] * (layout.shards - 1)
    assert sum(row.length for row in index) == layout.tokens
    for row in index:
        assert (
            zlib.crc32(
                shards[row.shard][row.byte_offset : row.byte_offset + 2 * row.length]
            )
            == row.ids_crc32
        )


@pytest.mark.parametrize("slot", [1, 899, 900, 2_000, 10**9])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences = [sequence.tobytes() for sequence in read_sequences(written[0])]
    assert [
        sequence.tobytes() for sequence in read_sequences(written[0], slot)
    ] == all_sequences[slot:]


def test_output_is_independent_of_input_order_and_partitioning(
    spark, vocabulary, written, tmp_path
):
    shuffled_df = frame(spark, awkward()[::-1]).repartition(5)
    write_shards(
        shuffled_df, vocabulary, str(tmp_path / "out"), **OPTIONS | {"waves": 1}
    )
    assert read_shard_bytes(tmp_path / "out") == read_shard_bytes(written[0])


def test_interrupted_run_resumes_after_last_completed_wave(
    spark, vocabulary, written, tmp_path, monkeypatch
):
    attempts = []

    def fail_on_third_write(writer, folder):
        attempts.append(Path(folder).name)
        if len(attempts) == 3:
            raise InterruptedError
        return write_attempt(writer, folder)

    monkeypatch.setattr(training_order, "write_attempt", fail_on_third_write)
    with pytest.raises(InterruptedError):
        write_shards(frame(spark, awkward()), vocabulary, str(tmp_path), **OPTIONS)
    with pytest.raises(FileNotFoundError):
        next(read_sequences(str(tmp_path)))
    index = write_shards(
        frame(spark, awkward()), vocabulary, str(tmp_path), **OPTIONS
    ).collect()
    assert attempts == ["index", "0", "1", "1"]
    assert (read_shard_bytes(tmp_path), to_multiset(index)) == (
        read_shard_bytes(written[0]),
        to_multiset(written[1]),
    )


def test_large_token_ids_use_four_bytes(spark, tokenizer_folder, tmp_path):
    write_shards(
        frame(spark, [(1, None)]),
        Vocabulary(spark, end_id=70_000),
        str(tmp_path / "out"),
        sequence_length=3,
    )
    assert [
        sequence.tolist() for sequence in read_sequences(str(tmp_path / "out"))
    ] == [[70_000] * 3]


def test_refuses_to_overwrite_existing_output(spark, vocabulary, written):
    with pytest.raises(FileExistsError, match="other documents"):
        write_shards(frame(spark, [(1, "text")]), vocabulary, written[0])


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        write_shards(frame(spark, []), vocabulary, str(tmp_path / "out")).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path / "out"))) == []
