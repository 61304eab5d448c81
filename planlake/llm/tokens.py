"""Token ids of whole texts by a public tokenizer file, with a cache of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from planlake.llm.words import utf8_texts

#: Words kept per Python worker, also with the punctuation beside them, and the length up to which they are.
#: Frequent words come early; later ones are encoded each time.
CACHED_WORDS = 250_000
CACHED_LENGTH = 64

#: The split of a text in words by word_bpe_49k.json.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts with other characters than these, or with special tokens, go through the
#: tokenizer whole: there, normal forms and lower case depend on more than a word.
_UNUSUAL = regex.compile(r"[^\t\n\r\x20-\x7E\xA0-įı-ɏ‐-‧€]|<\|")
#: Turns a word's bytes into the characters that stand for them in the vocabulary.
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


class _Words(dict):
    """Text without white space -> its token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model

    def __missing__(self, text: str) -> bytes:
        words = [text] if text.isalpha() else _WORD.findall(text)
        ids = self._word_ids(text) if words == [text] else b"".join(map(self.__getitem__, words))
        if len(self) < CACHED_WORDS and len(text) <= CACHED_LENGTH:
            self[text] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        """By the model alone: the tokenizer's other steps prepare whole texts, and take most of a single word's time."""
        if not word.isascii():
            word = _BYTES.pre_tokenize_str(word)[0][0]
        return np.array([token.id for token in self.model.tokenize(word)], dtype="<u4").tobytes()


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_cached_encoder(definition: str) -> Callable[[str], bytes]:
    """text -> token ids, for a byte-level tokenizer that encodes the lower-case words of a text one by one."""
    tokenizer = Tokenizer.from_str(definition)
    words = _Words(tokenizer)

    def encode(text: str) -> bytes:
        if _UNUSUAL.search(text):
            return _ids(tokenizer, text)
        return b"".join(map(words.__getitem__, text.lower().split()))  # no word holds white space

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, key: str = "doc_id", end_id: int = 0) -> DataFrame:
    """(id, piece, start, length, ids) of every document: its token ids and end_id, cut every capacity tokens.

    ids is binary, little-endian unsigned 32-bit.  docs needs key and text; a
    null text is empty, and is the end id alone.  Repeated rows give repeated
    pieces.  The tokenizer's definition travels with the tasks, so the file need
    only be readable where the query is built.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_cached_encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for key_value, text in zip(part.column(0).to_pylist(), utf8_texts(part.column(1)), strict=True):
                    ids = encode(text.decode()) + end
                    rows += [(key_value, i // step, i // 4, ids[i : i + step]) for i in range(0, len(ids), step)]
                keys, pieces, starts, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    schema = "id long, piece int, start long, length long, ids binary"
    return docs.select(F.col(key).cast("long"), "text").mapInArrow(cut, schema)
