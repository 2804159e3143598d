import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kneepoint.llm import pfor, queries, token_files
from kneepoint.llm.arrays import lengths_to_offsets
from kneepoint.llm.shards import ShardReader, ShardWriter
from kneepoint.llm.tokenization import WordEncoder
from tests.llm.corpus import to_multiset, prose, read_table_columns


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path()))


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(Tokenizer.from_file(str(get_tokenizer_path())))


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_round_trips_blocks_of_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 2**width, pfor.BLOCK_SIZE) for width in range(26)]
    blocks += [
        np.minimum(rng.zipf(1.3, pfor.BLOCK_SIZE) + 999, pfor.MAX_VALUE)
        for _ in range(20)
    ]
    values = np.concatenate(blocks)
    encoded, sizes = pfor.encode(values, percentile)
    assert (pfor.decode(encoded, lengths_to_offsets(sizes)[:-1]) == values).all()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(pfor.BLOCK_SIZE) % 4
    values[5] = 1000 + (77 << 2 | 1)
    encoded, _ = pfor.encode(values)
    assert encoded.tolist() == [1000, 1 << 8 | 2, *[0xE4E4E4E4] * 8, 77 << 7 | 5]
    with pytest.raises(ValueError, match="between"):
        pfor.encode(values + pfor.MAX_VALUE)


def test_reader_supports_random_access_and_rejects_truncated_shard():
    token_ids = np.random.default_rng(1).integers(0, 50_000, 1000).tolist()
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, percentile=90)
    writer.add(pa.array([4, None]), pa.array([token_ids[:3], token_ids[3:300]]))
    writer.add(pa.array([9]), pa.array([token_ids[300:]]))
    assert writer.finish() == (3, 1000)
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [4, None, 9]
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert reader.tokens(start, end).tolist() == token_ids[start:end]
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


_TEXT_FRAGMENTS = [
    *"aJZÉßÿİΣ9.,'!<| \t\n\u00a0\u2003\u0301\u030c\x1c漢😀",
    "'s",
    "ing",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_tokenizer_ids(tokenizer, word_encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder(pa.array(texts)).to_pylist() == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json"))))


def test_token_files_contain_every_document_in_order(spark, corpus, lab, tokenizer):
    rows = [(-3, None), (-2, ""), (-1, " \n")]
    rows += sorted(read_table_columns(lab, "documents", "doc_id", "text"))
    rows += [
        (900, " ".join(prose(0, 50_000))),
        (901, "Twice"),
        (901, "Twice"),
        (None, "No id"),
    ]
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        (zlib.crc32(np.array(tokens, "<u4").tobytes()) for tokens in token_ids),
    )
    assert to_multiset(
        queries.token_output(spark, corpus(documents=rows[::-1]))
    ) == to_multiset(expected)


def test_write_recovers_from_task_failure(spark, documents, out, monkeypatch):
    class FailOnceShardWriter(ShardWriter):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return super().finish()

    monkeypatch.setattr(token_files, "ShardWriter", FailOnceShardWriter)
    rows = [(n, "  Mixed CASE\n" + " ".join(prose(n, n))) for n in range(20)]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(documents(rows), out, tokenizer_path, end_id=50256)
    decode = Tokenizer.from_file(str(tokenizer_path)).decode
    actual = token_files.read_token_files(spark, out).collect()
    assert [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4"))) for row in actual
    ] == rows
    assert {file.suffix for file in Path(out).iterdir() if file.is_file()} == {".pfor"}
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            documents(rows), out, tokenizer_path, end_id=50256
        )
