"""Test the token store against the tokenizers library and verify its ORC file layout."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from parcelstar.llm.token_store import (
    read_shards,
    read_tokens,
    token_checksums,
    write_tokens,
)
from parcelstar.llm.tokenizing import TextEncoder
from tests.building import collect_sorted, settings
from tests.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *" \n\t.,!'sé😀\N{NO-BREAK SPACE}\N{EM SPACE}\x1c\x85",
        "  ",
        "the",
        "'ll",
        "12",
        "中文",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ] + [prose(1, 3000)]
    encode = TextEncoder(Path(get_tokenizer_path(name)).read_text()).open()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for batch in (texts[:1500], [""], texts[1500:]):
        token_ids, offsets = encode(pa.array(batch))
        actual = [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(doc_id, prose(doc_id)) for doc_id in range(60, 0, -1)]
    with settings(spark, SMALL_BATCH_SETTINGS):
        write_tokens(
            documents(spark, rows), str(tmp_path), get_tokenizer_path(), end_id=0
        )
    tokens_df = read_tokens(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offsets, doc_ids, lengths, sequences = zip(
        *collect_sorted(tokens_df, "start", "doc_id", "n_tokens", "token_ids")
    )
    decoded_texts = [tokenizer.decode(token_ids[:-1]) for token_ids in sequences]
    assert sort_rows(zip(doc_ids, decoded_texts)) == sort_rows(
        (row[0], row[1] or "") for row in rows
    )
    assert {token_ids[-1] for token_ids in sequences} == {0} and lengths == tuple(
        map(len, sequences)
    )
    assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    ]
    assert collect_sorted(token_checksums(tokens_df), "start", "ids_crc32") == list(
        zip(offsets, checksums)
    )
    assert read_shards(spark, str(tmp_path)).count() > 1


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path(), 0)
    assert token_checksums(read_tokens(spark, str(tmp_path))).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), get_tokenizer_path(), 0)


def test_orc_layout_supports_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    even_ids_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_tokens(
            even_ids_df,
            str(tmp_path),
            get_tokenizer_path(),
            0,
            stripe_bytes=1 << 16,
            row_group_rows=1000,
        )
    (orc_path,) = (tmp_path / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(orc_path)
    assert orc_file.nstripes > 2 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")

    def count_scanned_rows(predicate):
        filtered_df = spark.read.orc(str(orc_path)).where(predicate)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 5000") <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 5001") == 0
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1 << 16}):
        tokens_df = read_tokens(spark, str(tmp_path))
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert (
        "EqualTo(doc_id,5000)"
        in tokens_df.where("doc_id = 5000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
