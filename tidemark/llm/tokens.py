"""Encode text columns as token ids, using a vocabulary file in the ``tokenizers`` library format."""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm.buffers import lengths_to_offsets, cut, flatten

# Maps texts to their concatenated token ids and the offsets that delimit each text.
Encoder = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(vocabulary_file: str) -> Encoder:
    """Load an encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    The file is read on the driver and serialized with the tasks, so executors do not need a copy of it.
    """
    config_json = Path(vocabulary_file).read_text("utf-8")
    config = json.loads(config_json)
    return (
        _ByteLevelEncoder(config)
        if _is_plain_byte_level(config)
        else partial(_encode, Tokenizer.from_str(config_json))
    )


def _encode(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    tokenizer.no_truncation()
    ids = [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )
        for text in texts
    ]
    return np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is byte-level BPE with no extra options and token ids in merge rank order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


class _ByteLevelEncoder:
    """Byte-level BPE encoder that encodes each distinct word once with ``tiktoken``, 10x faster than ``tokenizers``.

    A space followed by a non-whitespace character always starts a new token, regardless of what precedes it. Texts
    can therefore be split there, and the chunks concatenated in any order, without changing any token id.
    """

    def __init__(self, config: dict):
        self._source = json.dumps(config)
        # The vocabulary represents printable bytes as themselves, and all other bytes as code points from U+0100 up.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        codepoint_to_byte = {
            0x100 + i: byte
            for i, byte in enumerate(sorted({*range(256)} - {*printable}))
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in regular_tokens.items()
        }
        self._merger = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

        token_to_id = ranks | {
            token.encode(): rank for token, rank in special_tokens.items()
        }
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False

    def __call__(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = cut(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten(
            self._encode_each(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches. Any chunk that is not a space-prefixed word, e.g. a text's first, starts a batch."""
        data, offsets = flatten(chunks)
        can_concat = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        batches = np.split(data, offsets[:-1][~can_concat])
        ids = np.concatenate(
            [self._encode_text(str(batch, "utf-8")) for batch in batches]
        )
        return cut(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_text(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of a million whitespace characters, so fall back to tokenizers.
            return np.array(
                Tokenizer.from_str(self._source)
                .encode(text, add_special_tokens=False)
                .ids,
                np.uint32,
            )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[space_positions] = self._opens_word[data[space_positions + 1]]
        return is_word_start
