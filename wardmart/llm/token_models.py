"""Tokenizer wrappers that support chunked token counting by detecting stable token boundaries.

The boundary between two characters is *stable* if the text on each side is tokenised independently,
regardless of the surrounding context. A tokenizer is rejected at load time if stability cannot be
determined from the two characters alone, for example because it normalises its input.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Protocol, Self

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardmart.llm.byte_bpe import is_split_boundary

_SPACE_MARKER = "▁"
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_CONTEXT_SENSITIVE_FLAGS = ("single_word", "lstrip", "rstrip")


class TokenModel(Protocol):
    """The tokenizer interface required for chunked token counting."""

    def count(self, text: str) -> int:
        """Return the number of tokens in the text, excluding BOS and EOS tokens."""

    def token_starts(self, text: str) -> list[int]:
        """Return the starting character offset of each token."""

    def is_stable(self, left_char: str, right_char: str) -> bool:
        """Return whether the boundary between two characters is stable."""


def load_token_model(path: str) -> TokenModel:
    """Load a Hugging Face tokenizer from a ``.json`` path, or a SentencePiece model otherwise."""
    return (ByteLevelModel if path.endswith(".json") else SentencePieceModel).load(path)


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece model that applies no normalisation other than escaping spaces."""

    model_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load and validate a ``.model`` file."""
        model = cls(Path(path).read_bytes())
        probe = "ﬁ  A\te\u0301"
        if not model._processor.normalize(probe).endswith(
            probe.replace(" ", _SPACE_MARKER)
        ):
            raise ValueError(f"{path} rewrites text before it splits it")
        return cls(model.model_file)

    def count(self, text: str) -> int:
        """Return the token count, treating strings like ``<s>`` as plain text."""
        return len(self._processor.encode(text, return_type="numpy"))

    def token_starts(self, text: str) -> list[int]:
        """Return the starting character offset of each token."""
        encoded = self._processor.encode(text, return_type="offset_mapping")
        return [start for start, _ in encoded["offsets"]]

    def is_stable(self, left_char: str, right_char: str) -> bool:
        """Return True if no vocabulary piece contains the pair, so no merge can span it."""
        return (
            tuple((left_char + right_char).replace(" ", _SPACE_MARKER))
            not in self._inner_pairs
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)

    @cached_property
    def _inner_pairs(self) -> frozenset[tuple[str, str]]:
        model = self._processor
        piece_ids = [
            index for index in range(model.vocab_size()) if not model.is_byte(index)
        ]
        return _adjacent_char_pairs(model.id_to_piece(piece_ids))


@dataclass(frozen=True)
class ByteLevelModel:
    """A byte-level tokenizer with GPT-2 regex pre-tokenisation and no normalisation."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load and validate a ``.json`` file, disabling truncation, padding and post-processing."""
        config = json.loads(Path(path).read_bytes())
        if config["normalizer"]:
            raise ValueError(f"{path} rewrites text before it splits it")
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        if not _BYTE_LEVEL_PRE_TOKENIZER.items() <= pre_tokenizer.items():
            raise ValueError(
                f"{path} does not split text by the byte-level pattern alone"
            )
        if any(
            token[flag]
            for token in config["added_tokens"]
            for flag in _CONTEXT_SENSITIVE_FLAGS
        ):
            raise ValueError(
                f"{path} has added tokens that depend on the text around them"
            )
        overrides = dict.fromkeys(("truncation", "padding", "post_processor"))
        return cls(json.dumps(config | overrides))

    def count(self, text: str) -> int:
        """Return the token count. An added token such as ``<|endoftext|>`` counts as one."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def token_starts(self, text: str) -> list[int]:
        """Return the starting character offset of each token."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return [start for start, _ in encoded.offsets]

    def is_stable(self, left_char: str, right_char: str) -> bool:
        """Return True if the pre-tokenizer splits the pair and no added token can span it."""
        return (
            is_split_boundary(left_char, right_char)
            and (left_char, right_char) not in self._inner_pairs
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _inner_pairs(self) -> frozenset[tuple[str, str]]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return _adjacent_char_pairs(token.content for token in added_tokens)


def _adjacent_char_pairs(tokens: Iterable[str]) -> frozenset[tuple[str, str]]:
    return frozenset(pair for token in tokens for pair in pairwise(token))
