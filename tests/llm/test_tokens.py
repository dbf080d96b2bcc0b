import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, token_ids
from tillstar.llm.token_files import (
    ORC_WRITE_OPTIONS,
    read_token_files,
    build_token_index,
    write_token_files,
)
from tillstar.llm.tokens import Vocabulary

FRAGMENTS = [
    *" \n\t\r\x0b'.,!-<|>sa1éÿ×÷世🙂 \x1c\x85",
    "'ll",
    "'s",
    "word",
    "  ",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    ids, offsets = Vocabulary().encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(token_ids, texts))


def test_token_files_round_trip_edge_case_rows(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, EDGE_CASE_ROWS), path, Vocabulary())
    actual = Counter(
        (row.doc_id, *row.ids) for row in read_token_files(spark, path).collect()
    )
    assert actual == Counter(
        (doc_id, *token_ids(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    index = build_token_index(spark, path).orderBy("start").collect()
    assert [row.start for row in index] == [
        0,
        *np.cumsum([row.n_tokens for row in index[:-1]]),
    ]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    token_dir = tmp_path_factory.mktemp("orc") / "tokens"
    texts = {3 * i: generate_text(i, i % 40) for i in range(6000)}
    small_stripe_options = ORC_WRITE_OPTIONS | {"orc.stripe.size": str(2**15)}
    write_token_files(
        documents(spark, texts.items()),
        str(token_dir),
        Vocabulary(),
        small_stripe_options,
    )
    return token_dir, texts


def test_index_lists_offsets_and_checksums_in_id_order(spark, stored):
    token_dir, texts = stored
    expected, start = [], 0
    for doc_id, ids in zip(texts, map(token_ids, texts.values())):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, build_token_index(spark, str(token_dir)).collect()))
        == expected
    )


def test_orc_files_contain_multiple_stripes_in_id_order(stored):
    token_dir, texts = stored
    files = [orc.ORCFile(path) for path in sorted(token_dir.glob("*.orc"))]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(texts)


@pytest.mark.parametrize("doc_id, found, most_decoded", [(9000, 1, 1000), (9001, 0, 0)])
def test_row_indexes_and_bloom_filters_prune_lookup(
    spark, stored, doc_id, found, most_decoded
):
    lookup_df = read_token_files(spark, str(stored[0]), [doc_id])
    assert len(lookup_df.collect()) == found
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_decoded
