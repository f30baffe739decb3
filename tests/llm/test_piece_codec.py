import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from shoptrail.llm.piece_codec import (
    PieceCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from shoptrail.llm.queries import PIECE_MODEL
from shoptrail.llm.segments import ID_TYPE, pack_ids
from shoptrail.llm.workers import tokenizer_path
from tests.llm.support import table
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n",
    "▁",
    "a▁ ▁b",
    "<s>a</s><unk><0x41>",
    "\0\x7f�\U0001fae0𝔘 日本語 é",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(tokenizer_path(PIECE_MODEL).read_bytes())


def assert_encodings_match(codec, library, texts):
    actual = [
        np.frombuffer(ids.as_py(), ID_TYPE).tolist()
        for ids in codec.encode(pa.array(texts))
    ]
    assert actual == library.encode(texts, add_bos=True, add_eos=True)


def test_encode_matches_sentencepiece_on_repeated_characters_with_tied_merges(
    codec, library
):
    runs = [
        prefix + char * n + "b"
        for prefix in ("", "a")
        for char in " -=.a*"
        for n in range(70)
    ]
    assert_encodings_match(codec, library, runs + EDGE_CASE_TEXTS)


def test_encode_matches_sentencepiece_on_randomly_concatenated_pieces(codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(2000)]
    texts += [
        "".join(rng.choices(pieces[:900], k=8)).replace(" ", "") for _ in range(2000)
    ]
    assert_encodings_match(codec, library, texts)


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(1)
    space_ids = [library.piece_to_id(piece) for piece in ("▁", "▁▁", "<0x20>")]
    candidate_ids = [0, *space_ids * 60, *range(3, 600)]
    rows = [
        [],
        *([1, *rng.choices(candidate_ids, k=rng.randrange(6)), 2] for _ in range(3000)),
    ]
    actual = codec.decode(pa.array(map(pack_ids, rows), pa.binary())).to_pylist()
    assert actual == [library.decode(ids) for ids in rows]


def test_document_round_trip_matches_sentencepiece(spark, library):
    model_path = tokenizer_path(PIECE_MODEL)
    texts = [
        None,
        "twice",
        "twice",
        "unbroken" * 20_000,
        "many words, " * 400_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = table(spark, [(None, text) for text in texts]).withColumn("ids", lit(0))
    invalid_utf8 = docs.limit(1).withColumn("text", lit(b"a\xff").cast("string"))
    actual = decode_ids(encode_texts(docs.union(invalid_utf8), model_path), model_path)
    expected = library.encode(
        [text or "" for text in [*texts, "a�"]], add_bos=True, add_eos=True
    )
    assert_rows_equal(
        actual.select("ids", "text", "key"),
        [(pack_ids(ids), library.decode(ids), 7) for ids in expected],
    )
    single_pass = encode_and_decode(docs.union(invalid_utf8), model_path).select(
        "coded.*"
    )
    assert_rows_equal(
        single_pass, [(pack_ids(ids), library.decode(ids)) for ids in expected]
    )


def test_empty_input_returns_no_rows(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    assert_rows_equal(
        decode_ids(encode_texts(table(spark, []), model_path), model_path), []
    )
