"""Pre-tokenization of text into words that a byte-level tokenizer encodes independently."""

import string

import numpy as np
import pyarrow as pa

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# True for bytes that cannot start a whitespace character. The four exceptions are the lead bytes
# of the no-break space and the other non-ASCII spaces.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

# The lead byte of U+00C0 to U+00FF, then the trailing bytes of its only non-letters, × and ÷.
_ACCENTED, _TIMES, _DIVIDED_BY = 0xC3, 0x97, 0xB7


def get_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte offsets of each text."""
    _, offsets_buffer, data_buffer = (
        pa.concat_arrays([texts]).cast(pa.large_string()).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of `texts` and each text's word offsets. `texts` must not contain nulls.

    Text is split only where a `SPLIT_PATTERN` match is guaranteed to begin: before the last space
    preceding a word, around a newline preceding a word, and between a letter and punctuation. A
    word may span several matches, but applying the pattern per word or per text is equivalent.
    """
    raw, offsets = get_utf8_bytes(texts)
    is_boundary = np.zeros(len(raw) + 1, bool)
    space_idx = np.flatnonzero((raw[:-1] == ord(" ")) | (raw[:-1] == ord("\n")))
    is_boundary[space_idx] = _IS_WORD_START[raw[space_idx + 1]]
    # A space at the end of one text does not belong to the first word of the next.
    is_boundary[offsets - 1] = False
    is_boundary[
        space_idx[is_boundary[space_idx] & (raw[space_idx] == ord("\n"))] + 1
    ] = True

    punct_idx = (
        np.flatnonzero(
            np.frombuffer(raw.tobytes().translate(_IS_PUNCTUATION), bool)[2:]
        )
        + 2
    )
    prev_byte = raw[punct_idx - 1]
    lead_byte = raw[punct_idx - 2]
    is_accented = (
        (lead_byte == _ACCENTED) & (prev_byte != _TIMES) & (prev_byte != _DIVIDED_BY)
    )
    is_boundary[punct_idx[_IS_ASCII_LETTER[prev_byte] | is_accented]] = True
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(raw)
    )
    return words, np.searchsorted(splits, offsets)
