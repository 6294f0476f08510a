"""Language-independent style features based on character classes, word lengths and repetition."""

import string

import numpy as np
import pyarrow as pa

from feedlens.llm.words import Words, ngrams, text_bytes

# Character classes whose relative frequencies are used as features. All other characters count as ordinary letters.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "'\"()-",
    "#$%&*@^~",
    "+/<=>[\\]_`{|}",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
REPEAT_SPANS = (1, 2, 5)

NUM_FEATURES = len(CHARACTER_KINDS) + len(REPEAT_SPANS) + 4


def style_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and ``NUM_FEATURES`` columns."""
    data = text_bytes(texts)
    num_classes = len(CHARACTER_KINDS) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS, start=1):
        byte_to_class[list(characters.encode())] = class_id
    class_counts = np.bincount(
        data.owners * num_classes + byte_to_class.take(data.values),
        minlength=len(texts) * num_classes,
    )
    char_fractions = class_counts.reshape(-1, num_classes)[:, 1:] / data.sizes[:, None]

    words = Words(data)
    lengths, hashes = words.lengths, words.hashes()
    is_consecutive_repeat = np.append(
        False, (np.diff(hashes.values) == 0) & (np.diff(hashes.owners) == 0)
    )
    counts = [
        lengths.where(lengths.values <= SHORT_WORD_BYTES).sizes,
        lengths.where(lengths.values >= LONG_WORD_BYTES).sizes,
        hashes.where(is_consecutive_repeat).sizes,
        *(
            grams.sizes - grams.distinct().sizes
            for grams in (ngrams(hashes, n) for n in REPEAT_SPANS)
        ),
    ]
    word_fractions = np.column_stack(counts) / np.maximum(hashes.sizes, 1)[:, None]
    return np.column_stack([char_fractions, word_fractions, np.log1p(hashes.sizes)])
