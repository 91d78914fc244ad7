"""Batch byte-level BPE tokenization with sentence boundary detection.

Token ids match the output of the `tokenizers` library for the same tokenizer file. Typical text is encoded
with `tiktoken` using the same vocabulary, which is about ten times faster.
"""

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from bannerlake.llm.batches import iter_byte_strings, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# The pattern a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# The vocabulary stores printable bytes as is and maps the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, 256))
# Tokens never span the end of a word. In code, data, Chinese and Japanese, words often end at punctuation.
_WORD_END = re.compile(
    r"(?<=\S)[ \n]|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])[\t.,;:!?/+。、，；：！？]"
)
_CHUNK_LENGTH = 4096


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a `tokenizers` JSON definition. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    tokenizer_json = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
    )
    if (
        not is_byte_level_bpe
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that neither normalises text nor adds a space."
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges.")
    if any(_WORD_END.search(token["content"]) for token in config["added_tokens"]):
        raise ValueError(
            "The tokenizer's added tokens must not reach across the end of a word."
        )
    return tokenizer_json


class TokenizedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the end offsets of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class BatchTokenizer:
    """Encodes batches of texts using a tokenizer definition from `read_tokenizer`."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._general: Tokenizer | None = None
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._fast = tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._ends_in_stop, self._starts_with_space, self._ends_line = np.zeros(
            (3, self._fast.n_vocab), bool
        )
        self._ends_in_stop[
            [token_id for token, token_id in ranks.items() if token[-1] in b".!?"]
        ] = True
        self._starts_with_space[
            [token_id for token, token_id in ranks.items() if token.startswith(b" ")]
        ] = True
        self._ends_line[
            [token_id for token, token_id in ranks.items() if token.endswith(b"\n")]
        ] = True

    def _encode_slowly(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def _ids_of(self, text: str) -> np.ndarray:
        """Encode in chunks, falling back to `tokenizers` for long unbroken runs that would stall `tiktoken`."""
        encoded_chunks = [np.empty(0, TOKEN_DTYPE)]
        start = 0
        while start < len(text):
            word_end = _WORD_END.search(text, start + _CHUNK_LENGTH)
            chunk = text[start : word_end and word_end.start()]
            if len(chunk) > 2 * _CHUNK_LENGTH:
                encoded_chunks.append(self._encode_slowly(chunk))
            else:
                encoded_chunks.append(
                    self._fast.encode_to_numpy(
                        chunk, allowed_special="all", disallowed_special=()
                    )
                )
            start += len(chunk)
        return np.concatenate(encoded_chunks)

    def encode(self, texts: pa.Array, eos_id: int) -> TokenizedBatch:
        """Tokenize each text and append `eos_id`. Sentences end at a newline or at `.!?` followed by a space."""
        encoded = [
            self._ids_of(data.decode(errors="replace"))
            for data in iter_byte_strings(texts)
        ]
        ids = np.concatenate(encoded, dtype=TOKEN_DTYPE)
        text_ends = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))[1:]
        is_sentence_end = self._ends_line.take(ids)
        punct_indices = np.flatnonzero(self._ends_in_stop.take(ids[:-1]))
        is_sentence_end[punct_indices] |= self._starts_with_space[
            ids[punct_indices + 1]
        ]
        sentence_ends = np.flatnonzero(is_sentence_end) + 1
        return TokenizedBatch(
            np.insert(ids, text_ends, eos_id),
            text_ends + np.arange(1, len(text_ends) + 1),
            sentence_ends + np.searchsorted(text_ends, sentence_ends),
        )
