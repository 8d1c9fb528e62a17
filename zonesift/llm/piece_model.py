"""A SentencePiece model in a form that travels with the tasks."""

import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from zonesift.llm.arrays import split_batches

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_ENCODE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """The serialized ``model``, and the bytes that each id stands for."""

    model: bytes
    tokens: pa.Array

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Read a file on this machine; by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR")
        model = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        tokens = [
            (
                bytes([int(piece[1:-1], 16)])
                if processor.is_byte(number)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for number, piece in enumerate(
                map(processor.id_to_piece, range(len(processor)))
            )
        ]
        if (
            any(b" " in token.lstrip(b" ") for token in tokens)
            or tokens[processor.encode("a")[0]][:1] != b" "
        ):
            raise ValueError(
                "only models that add a leading space, and have spaces only before words, are supported"
            )
        return cls(model, pa.array(tokens, pa.binary()))

    def ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. A word's first character is the space that the model would add, and more follows."""
        processor = SentencePieceProcessor(model_proto=self.model)
        kind = pa.list_(pa.int32())
        unspaced = (
            [word[1:] for word in some.to_pylist()]
            for some in split_batches([words], _ENCODE_BATCH_SIZE)
        )
        encoded = [
            pa.array(processor.encode(some, num_threads=1), kind) for some in unspaced
        ]
        return pa.chunked_array(encoded, kind).combine_chunks()
