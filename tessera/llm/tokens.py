"""Words of many texts at once, and their token ids."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

#: Bytes of text that are split and encoded together: more share more words.
TOGETHER = 8 << 20
#: Words whose ids a worker keeps, about 200 bytes each, before it starts anew.
KNOWN_WORDS = 600_000
#: Words encoded as one text.
JOINED = 2000

#: What a byte is to the encoder: white space, a letter or digit of ASCII, punctuation that often ends a word, or other.
SPACE, PLAIN, MARK, OTHER = range(4)
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[list(b" \t\n\x0b\x0c\r")] = SPACE
KIND[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = PLAIN
KIND[list(b".,!?;:")] = MARK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def gathered(batches: Iterator[pa.RecordBatch], column: str, size: int = TOGETHER) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables whose ``column`` holds ``size`` bytes or little more, unless one batch does."""
    found, taken = [], 0
    for batch in batches:
        if batch.num_rows:
            found.append(batch)
            taken += batch[column].nbytes
        if taken >= size:
            yield pa.Table.from_batches(found).combine_chunks()
            found, taken = [], 0
    if found:
        yield pa.Table.from_batches(found).combine_chunks()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (a null has none), and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def cut(data: np.ndarray, keep: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The kept bytes as strings that start at ``starts``, where the first kept byte is one."""
    sizes = np.add.reduceat(keep.view(np.uint8), starts, dtype=np.int64) if len(starts) else np.zeros(0, dtype=np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


class WordEncoder:
    """Token ids of texts, encoded by the word.

    It is for tokenizers that put all into lower case, drop white space, never join letters and punctuation in a token,
    and mark tokens that end a word with ``</w>``.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, punctuation after a word apart, and how many words come before each text's end."""
        data, ends = text_bytes(texts)
        if not len(data):
            return pa.array([], pa.large_binary()), np.zeros(len(ends), dtype=np.int64)
        kind = KIND[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[ends] = True
        before = np.r_[np.uint8(SPACE), kind[:-1]]
        after = np.r_[kind[1:], np.uint8(SPACE)]
        apart = (kind == MARK) & (before == PLAIN) & ((after == SPACE) | begins[1:])
        keep = kind != SPACE
        first = keep & ((before == SPACE) | begins[:-1] | apart)
        if b"<|" not in data.tobytes():  # special tokens are matched as written
            data = LOWER[data]
        starts = np.flatnonzero(first)
        return cut(data, keep, starts), np.searchsorted(starts, ends)

    def learn(self, words: list[bytes]) -> None:
        """Adds words' ids to those known."""
        texts = [w.decode() for w in words]
        simple = [t.isalpha() for t in texts]
        one = list(compress(words, simple))
        joined = list(compress(texts, simple))
        for k in range(0, len(one), JOINED):
            part = one[k : k + JOINED]
            ids = np.array(self.tokenizer.encode(" ".join(joined[k : k + JOINED]), add_special_tokens=False).ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(part):  # some letters come apart when normalised
                self._each(part)
                continue
            data, bounds = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(part, (data[a:b] for a, b in zip([0, *bounds], bounds))))
        self._each([w for w, s in zip(words, simple) if not s])

    def _each(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, encoded))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known = self.known
        words, counts = self.split(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn([w for w in distinct if w not in known])
        # Taken in the order of the texts, the words' ids lie in one buffer, which is cut where texts end.
        ids = pa.array([known[w] for w in distinct], pa.large_binary()).take(words.indices)
        if not len(ids):
            return [b""] * len(texts)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[counts].tolist()
        view = memoryview(data or b"")
        return [bytes(view[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """A worker's encoder, kept from task to task with the words that it knows."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
