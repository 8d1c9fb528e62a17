"""A byte-level BPE vocabulary, read from a ``tokenizers`` JSON file into arrays that travel with the tasks."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"

# The bytes that such a file writes as themselves. The others, in order, are written as U+0100 and onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + number): byte
    for number, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def _validate_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    extras = [
        spec.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or any(extras):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space or word markers is supported"
        )


def _validate_merge_order(merges: np.ndarray, size: int) -> None:
    ranks = np.arange(len(merges))
    made_at = np.full(size, -1)
    made_at[merges[:, 2]] = ranks
    if (made_at[merges[:, 2]] != ranks).any() or (
        made_at[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ValueError(
            "every merge must make a token of its own, from tokens that earlier merges make"
        )


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each id, and the merges as rows (left, right, merged) in the order of their ranks."""

    tokens: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    merges: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Read a file on this machine; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        spec = json.loads(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}").read_bytes()
        )
        _validate_byte_bpe(spec)

        ids = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        spelled = {number: text.encode() for text, number in special_ids.items()}
        spelled |= {
            number: bytes(map(_CHAR_TO_BYTE.get, text))
            for text, number in ids.items()
            if number not in spelled
        }
        tokens = pa.array(
            [spelled.get(number, b"") for number in range(max(spelled) + 1)],
            pa.binary(),
        )
        byte_ids = np.array(
            [
                ids[character]
                for character in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
            ],
            np.int32,
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        )
        _validate_merge_order(merges, len(tokens))
        keys = merges[:, 0] << 32 | merges[:, 1]
        return cls(
            tokens,
            byte_ids,
            special_ids,
            merges,
            np.sort(keys),
            np.argsort(keys).astype(np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of ids; -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        places = self.sorted_pairs.searchsorted(keys, side="right") - 1
        return np.where(
            self.sorted_pairs[places] == keys, self.sorted_ranks[places], -1
        )
