import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm import jobs
from sluicebox.llm.text_encoder import TextEncoder
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.session import session_settings
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, table

WORD_TOKENIZER_PATH = jobs.tokenizer_path(jobs.WORD_TOKENIZER)


def encode_texts(tokenizer_path: str, texts: list, end_id: int) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, end_id) for encoding in encodings]


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    encoder = TextEncoder(Path(WORD_TOKENIZER_PATH).read_text(encoding="utf-8"), "<u2")
    fragments = st.sampled_from([*"aAsz '.1\n\x85\xa0\xdf", "'ll", "<|endoftext|>"])
    fragments |= st.characters(max_codepoint=0x3FF)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=20).map("".join) | st.text(max_size=8))
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
            map(len, expected)
        )

    assert_encodings_match()


def test_job_output_matches_reference_tokenizer(spark, dirty_dir):
    docs = table(dirty_dir, "documents").sort_values("doc_id")
    expected_ids = encode_texts(WORD_TOKENIZER_PATH, docs.text.tolist(), 2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = jobs.token_id_files(spark, dirty_dir).toPandas().sort_values("doc_id")
    assert result.n_tokens.tolist() == list(map(len, expected_ids))
    assert (
        result.start.tolist() == (result.n_tokens.cumsum() - result.n_tokens).tolist()
    )
    assert result.ids_crc32.tolist() == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_documents_round_trip(spark, tmp_path, name, end_id):
    tokenizer_path = jobs.tokenizer_path(name)
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, EDGE_CASE_DOCUMENTS), str(output_dir), tokenizer_path, end_id
    )
    (output_dir / "part-000000-of-a-lost-task.tokens").write_bytes(b"\1\2")
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    expected = Counter(zip(doc_ids, encode_texts(tokenizer_path, texts, end_id)))
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [None, None, *sorted(doc_ids[:-2])]

    memmapped_ids = []
    for part in (
        pd.read_parquet(output_dir / "manifest").sort_values("base").itertuples()
    ):
        tokens = np.memmap(output_dir / f"{part.name}.tokens", part.id_type, "r")
        memmapped_ids += np.split(
            tokens,
            np.memmap(output_dir / f"{part.name}.offsets", "<u8", "r")[1:-1].astype(
                int
            ),
        )
        assert tokens.itemsize == (2 if end_id == 2 else 4)
    assert [token_ids.tolist() for token_ids in memmapped_ids] == [
        row.token_ids for row in rows
    ]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
