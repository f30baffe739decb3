"""SentencePiece BPE encoding (by dynamic programming over prefixes) and decoding.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning it encodes to the same two pieces in isolation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each prefix therefore has a unique last piece: the Aho-Corasick match ending
there that is compatible with the last piece of the preceding prefix. A single forward pass fills
the table of last pieces, and backtracking through it recovers the token ids.
"""

import functools
import itertools
import math
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from shoptrail.llm.arrays import from_bytes, slice_by_bytes, to_bytes_and_offsets
from shoptrail.llm.columns import decodable_text
from shoptrail.llm.segments import ID_TYPE, SegmentEncoder, pack_ids
from shoptrail.llm.workers import prepare_workers

_SPACE_MARK = "▁"
_NO_MERGE = -math.inf
_PAIR_CACHE_SIZE = 200_000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# Detects models that normalize text, trim spaces or are not BPE: their encoding differs from ours.
_PROBE_TEXT = "  Unbelievably ﬁne,\tre-tokenized  Ａ① é\n\U0001fae0 1024 "


def encode_texts(
    docs: DataFrame,
    model_file: str | Path,
    *,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column with the packed token ids of each full text, including BOS and EOS.

    Null text is encoded as an empty string, and invalid UTF-8 bytes as U+FFFD. Rows are processed
    independently, so duplicates and empty input need no special handling. Merge score ties go to
    the leftmost pair. An existing ``ids_col`` column is replaced; others pass through.

    Raises:
        ValueError: If the model is not BPE, lacks byte fallback or normalizes text.
    """
    model = _load_validated_model(docs, model_file)

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(model).encode(texts)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each downstream use.
    return docs.withColumn(
        ids_col, encode.asNondeterministic()(decodable_text(text_col))
    )


def decode_ids(
    df: DataFrame,
    model_file: str | Path,
    *,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's packed token ids into ``text_col``, replacing that column if it exists.

    Null or empty ids decode to an empty string. Each invalid UTF-8 byte piece decodes to U+FFFD.
    """
    model = _load_validated_model(df, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model).decode(ids)

    return df.withColumn(text_col, decode(coalesce(ids_col, lit(b""))))


def encode_and_decode(
    docs: DataFrame,
    model_file: str | Path,
    *,
    text_col: str = "text",
    result_col: str = "coded",
) -> DataFrame:
    """Add a struct of token ``ids`` and their ``decoded`` text, to audit a tokenizer's round trip.

    Equivalent to ``encode_texts`` then ``decode_ids``, but the ids cross the JVM-Python boundary
    only once.
    """
    model = _load_validated_model(docs, model_file)

    @arrow_udf("ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(model).decode(ids)], ["ids", "decoded"]
        )

    result = round_trip.asNondeterministic()(decodable_text(text_col))
    return docs.withColumn(result_col, result)


def _load_validated_model(df: DataFrame, model_file: str | Path) -> bytes:
    prepare_workers(df.sparkSession)
    model = Path(model_file).read_bytes()
    _get_codec(model)
    return model


@functools.lru_cache(maxsize=1)
def _get_codec(model: bytes) -> "PieceCodec":
    return PieceCodec(model)


class PieceCodec:
    """Table-based codec for one model. Uses sentencepiece only to load and validate the model."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._begin = pack_ids([processor.bos_id()])
        self._end = pack_ids([processor.eos_id()])
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")

        surfaces, initial_surfaces = [], []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surface = initial_surface = bytes([self._byte_ids.index(token_id)])
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surface = initial_surface = processor.decode([token_id]).encode()
            else:
                self._ids[piece], self._scores[piece] = token_id, processor.get_score(
                    token_id
                )
                surface, initial_surface = (
                    piece.encode(),
                    piece.removeprefix(" ").encode(),
                )
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])

        self._automaton = ahocorasick.Automaton()
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
            for pair in itertools.pairwise(piece.encode()):
                can_split[pair] = False
        self._automaton.make_automaton()
        self._history = functools.lru_cache(len(processor))(self._merge_history)
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._segments = SegmentEncoder(can_split, self._encode_segment)

        expected = pack_ids(processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True))
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected:
            raise ValueError(
                "only BPE models that leave text unnormalized are supported"
            )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids, including BOS and EOS."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", " ")
        ids = self._segments(pc.binary_join_element_wise(prefixes, unescaped, ""))
        return pc.binary_join_element_wise(self._begin, ids, self._end, b"")

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        """Decode each row of packed token ids to text."""
        decoded = [self._decode_slice(batch) for batch in slice_by_bytes(packed_ids)]
        return pa.chunked_array(decoded, pa.string()).combine_chunks()

    def _decode_slice(self, packed_ids: pa.Array) -> pa.StringArray:
        data, offsets = to_bytes_and_offsets(packed_ids)
        ids = data.view(ID_TYPE).copy()
        offsets = offsets // ID_TYPE.itemsize
        # Look up each text's first visible piece without the prefix space added during encoding.
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_indices = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_indices[first_indices < offsets[1:]]] += len(self._is_visible)
        text_bytes, byte_offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        texts = from_bytes(text_bytes, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped])

    def _encode_segment(self, text: str) -> list[int]:
        # last_piece[n] ends text[:n]. It is a single character unless a longer match is compatible.
        last_piece = ["", *text]
        matched_end = -1
        for end, piece in self._automaton.iter(text):
            if end > matched_end and self._compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1], matched_end = piece, end

        reversed_ids, stop = [], len(text)
        while stop:
            piece = last_piece[stop]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            stop -= len(piece)
        return reversed_ids[::-1]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step of a piece."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(a + b, _NO_MERGE)
                for a, b in itertools.pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return steps
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE forms ``right`` after ``left`` with no merge across their boundary."""
        right_steps = self._history(right)
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_steps = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            _, left_symbol, left_score = left_steps[left_idx]
            right_symbol, _, right_score = right_steps[right_idx]
            boundary_score = self._scores.get(left_symbol + right_symbol, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1
