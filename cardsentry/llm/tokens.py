"""Token ids of whole texts, by a tokenizer file, cut into pieces of bounded length."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Distinct words a task remembers before it starts anew.
REMEMBERED = 300_000


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteSigns(dict):
    """The tokenizer's own spelling of each character, for str.translate."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordIds(dict):
    """Ids of each blank-free piece of text, as little-endian unsigned 32-bit bytes.

    The tokenizer must be a byte-level one in lower case that treats white space
    as a border without a token and any run of letters as one word.  A text's ids
    are then those of its words in a row, and a word of Latin letters can go
    straight to the tokenizer's model, which is faster than the whole chain.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.signs = self.tokenizer.model, ByteSigns()

    def encode(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        if word.isalpha() and max(word) < "\u0130":  # Latin letters whose lower case is one letter
            low = word.lower()
            if low != word:
                ids = self[low]
            else:
                ids = pack_ids([t.id for t in self.model.tokenize(low.translate(self.signs))])
        elif word[-1] in ",." and stem.isalpha() and max(stem) < "\u0130":  # a sign after letters is a token of its own
            ids = self[stem] + self[word[-1]]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        # str.split() also splits at these four, which are no white space to the tokenizer.
        if re.search("[\x1c-\x1f]", text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def _pieces(path: str, size: int, end_id: int):
    end = pack_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        for ids, texts in text_slices(batches):
            out: dict[str, list] = {"doc": [], "piece": [], "start": [], "length": [], "ids": []}
            for key, text in zip(ids, texts, strict=True):
                all_ids = words.text(text or "") + end
                for i, at in enumerate(range(0, len(all_ids), 4 * size)):
                    part = all_ids[at : at + 4 * size]
                    for name, value in zip(out, (key, i, at // 4, len(part) // 4, part), strict=True):
                        out[name].append(value)
            if len(words) > REMEMBERED:
                words.clear()
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], names=list(out))

    return run


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every row's text followed by ``end_id``, in pieces of at most ``size``.

    ``tokenizer`` is the path of a file for the tokenizers library, readable on
    every executor, whose pre-tokenizer drops white space.  A null text counts
    as empty and gives the end id alone.  Returns ``id_col``, piece (from 0),
    start (ids before it), length and ids (little-endian unsigned 32-bit).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        _pieces(tokenizer, size, end_id), "doc long, piece int, start long, length long, ids binary"
    ).withColumnRenamed("doc", id_col)
