"""Language-agnostic document features that distinguish prose from all-caps text, symbol noise, menus and repetition."""

import operator
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bannerlake.llm.batches import iter_byte_strings

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|\t",
    "code": b"/\\_=~<>{}[]",
    "symbols": b"#$%&*^`",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    np.int64,
)
_WORD_FEATURES = (
    "length",
    "brevity",
    "word_length",
    "short_words",
    "long_words",
    "stutter",
    "variety",
    "line_variety",
)
FEATURES = (*_BYTE_CLASSES, "doubled_punctuation", *_WORD_FEATURES)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Lexical diversity (`variety`) is measured per chunk so that it does not decrease with text length.
_CHUNK_BYTES = 4096


def _dampen_ratio(ratio: np.ndarray | float) -> np.ndarray:
    """Log-scale a ratio to emphasize differences near zero."""
    return np.log1p(200 * ratio)


def compute_features(text: bytes) -> np.ndarray:
    """Compute `FEATURES` for a UTF-8 text, processing it in chunks to limit memory use."""
    byte_counts = np.zeros(256, np.int64)
    length_counts = np.zeros(17, np.int64)
    repeated_punct_count = repeated_word_count = distinct_word_count = 0
    for start in range(0, len(text), _CHUNK_BYTES):
        chunk = text[start : start + _CHUNK_BYTES]
        words = chunk.split()
        data = np.frombuffer(chunk, np.uint8)
        byte_counts += np.bincount(data, minlength=256)
        repeated_punct_count += np.count_nonzero(
            _IS_PUNCTUATION[data[1:][data[1:] == data[:-1]]]
        )
        length_counts += np.bincount(
            np.minimum(np.fromiter(map(len, words), np.int64, len(words)), 16),
            minlength=17,
        )
        repeated_word_count += sum(map(operator.eq, words, words[1:]))
        distinct_word_count += len(set(words))
    word_count = max(int(length_counts.sum()), 1)
    lines = text.splitlines()
    word_features = [
        np.log(word_count),
        word_count**-0.5,
        length_counts @ np.arange(17) / word_count,
        length_counts[:4].sum() / word_count,
        _dampen_ratio(length_counts[16] / word_count),
        repeated_word_count / word_count,
        distinct_word_count / word_count,
        len(set(lines)) / max(len(lines), 1),
    ]
    return np.concatenate(
        [
            _dampen_ratio(
                np.append(_BYTE_CLASS_MASKS @ byte_counts, repeated_punct_count)
                / max(len(text), 1)
            ),
            word_features,
        ]
    )


def text_features(text: Column) -> Column:
    """Return the `FEATURES` of each text as a float array column. Null text is treated as empty."""

    def compute_batch_features(texts: pa.Array) -> pa.Array:
        values = np.array(
            [compute_features(data) for data in iter_byte_strings(texts)], np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values.ravel()
        )

    return F.arrow_udf(compute_batch_features, "array<float>")(text)
