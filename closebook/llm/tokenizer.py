"""A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's regex. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In the vocabulary, printable bytes map to themselves and the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = {
    0x100 + n: byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Possible first bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}


class ByteBpe:
    """A tokenizer that matches ``tokenizers`` with special token insertion, truncation and padding disabled.

    Merges are applied by ``tiktoken``, which is several times faster. The two libraries agree when
    merges are listed in token id order and every token encodes to itself. Definitions that violate
    this, or aren't plain byte-level BPE, are rejected.
    """

    def __init__(self, definition: str):
        config = json.loads(definition) | {"truncation": None, "padding": None}
        self._definition = json.dumps(config)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        _require_plain_byte_level(config)
        vocabulary = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._special
        }
        _require_ranked_merges(
            config["model"]["merges"], vocabulary, Tokenizer.from_str(self._definition)
        )

        id_to_token = {
            rank: token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
            for token, rank in vocabulary.items()
        }
        id_to_token |= {rank: token.encode() for token, rank in self._special.items()}
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self.id_type = np.min_scalar_type(len(tokens) - 1)
        self.token_bytes = np.array([len(token) for token in tokens], np.int32)
        # A space followed by non-whitespace always starts a pre-token, regardless of context.
        self.starts_word = np.array(
            [
                len(t) > 1 and t[0] == 0x20 and t[1] not in _WHITE_SPACE_LEAD_BYTES
                for t in tokens
            ]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a tokenizer file on the driver. Executors receive its contents with their serialized tasks."""
        return cls(Path(path).read_text("utf-8"))

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids. Special token strings in the text are encoded as special tokens."""
        try:
            return self._ranked.encode_to_numpy(
                text.decode(), allowed_special="all"
            ).astype(self.id_type)
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex fails on a run of a million whitespace characters.
            return np.array(
                self._plain.encode(text.decode(), add_special_tokens=False).ids,
                self.id_type,
            )

    def decode(self, ids: pa.Array | np.ndarray) -> str:
        """Decode token ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids)
        tokens = self._tokens.take(
            ids[(ids >= 0) & (ids < len(self._tokens))].astype(np.int64)
        )
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_ranked", "_plain")
        }

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        special_ids = set(self._special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self._tokens.to_pylist())
            if token and rank not in special_ids
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _plain(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    unsupported = [
        (model["type"], pre_tokenizer.get("type"), decoder.get("type"))
        != ("BPE", "ByteLevel", "ByteLevel"),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normaliser, prefix space or word marks"
        )


def _require_ranked_merges(
    merges: list, vocabulary: dict[str, int], tokenizer: Tokenizer
) -> None:
    ranks = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
    model = tokenizer.model
    all_round_trip = all(
        [piece.id for piece in model.tokenize(token)] == [rank]
        for token, rank in vocabulary.items()
    )
    if (
        ranks != sorted(ranks)
        or not all_round_trip
        or len(vocabulary) != 256 + len(set(ranks))
    ):
        raise ValueError(
            "The vocabulary must hold the 256 bytes and one token per merge, in the order of the merges"
        )
