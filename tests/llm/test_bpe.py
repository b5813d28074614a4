from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchtrail.llm import queries
from searchtrail.llm.bpe import TextEncoder, decode_token_ids, encode_documents
from tests.llm.corpus import make_documents_df, random_text, read_table_rows
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    "  \n\n a  \t b \r\n",
    "It's THEY'RE 'll don't x's, 1234.5!?",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ 한국어 漢字 🙂👍🏽 \x00\x1c\x85\xa0 　 \xa0 z",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>. <|endoftext|",
    "a" * 1001 + " " + "ab" * 500 + "!" * 333 + " </w> x</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aabs't ,.\n\xa0é1<|>"), min_size=1))
def test_encoding_arbitrary_text_matches_reference(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_trailing_whitespace_encoding_is_independent_of_next_text(encoder, library):
    texts = ["", "one\n\n", "two", " ", "three"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encoding_concatenated_tokens_matches_reference(encoder, library):
    tokens = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    rng = random.Random(1)
    text = " ".join("".join(rng.choices(tokens, k=3)) for _ in range(10_000))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


def test_round_trip_with_edge_cases(spark, tokenizer_file, library):
    long_text = f"{random_text(random.Random(2), 300)}\n" * 200
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, long_text]),
        (None, "no id"),
        (0, ""),
        (0, ""),
    ]
    encoded = encode_documents(make_documents_df(spark, rows), tokenizer_file)
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert collect_sorted_rows(
        encoded.withColumn("text", decode_token_ids("ids", tokenizer_file))
    ) == sort_rows(
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer_file, library):
    ids = [*random.Random(3).choices(range(300), k=3000), 99_999]
    ids_df = spark.createDataFrame(
        [(1, [*ids, None, -1]), (2, None)], "n int, ids array<int>"
    )
    actual = collect_sorted_rows(
        ids_df.select("n", decode_token_ids("ids", tokenizer_file).alias("text"))
    )
    assert actual == [(1, library.decode(ids, skip_special_tokens=False)), (2, None)]


def test_rejects_settings_that_would_change_token_ids(tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TextEncoder(json.dumps(spec))


def test_query_matches_reference(spark, small_data):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )

    def build_expected_row(doc_id, text):
        ids = reference_token_ids(tokenizer, text)
        outputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(small_data, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_data)) == sort_rows(
        expected
    )
