"""Token counts without tokens: most words are one token, and it is known beforehand which.

No piece of the vocabulary holds a space after another character, so merges never cross the start
of a word, and a text's count is the sum over its words, each with the spaces before it. The
vocabulary strings that encode as exactly one token are found once per worker by encoding them all;
words among them count one. Only the others are merged, each distinct one once per worker as long
as it is remembered.

Null text counts as empty. Rows are counted one by one, so repeated rows and repeated or null ids
give a row each. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED_WORDS = 1_000_000

_WORDS = re.compile(r" *[^ ]+| +")


class WordCounts(dict):
    """Tokens of each word with the space before it, which the keys leave out. The model puts a
    space before every text as well, so the first word is no exception."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or self.model.encode("a") != [
                self.model.piece_to_id(SPACE + "a")]:
            raise ValueError(f"{path}: words do not encode independently of each other")
        words = [p[1:] for p in pieces if p[:1] == SPACE and p.strip(SPACE)]
        encoded = self.model.encode(words, num_threads=1)
        self.whole = {w: 1 for w, ids in zip(words, encoded) if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(self.whole)
        # A single space at the end of a text is a word without letters.
        count = self[word] = len(self.model.encode(word, num_threads=1)) if word else 1
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in _WORDS.findall(" " + text)]
        return sum(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _counts(path: str) -> WordCounts:
    return WordCounts(path)


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is a sentencepiece model that every executor can open.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model)
        for batch in batches:
            tokens = [counts.count(t.as_py()) for t in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(tokens, pa.int64())],
                                  names=["doc", "n_bytes", "n_tokens"])

    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(F.col(doc_id).alias("doc"),
                         F.octet_length(body).cast("bigint").alias("n_bytes"), body.alias("text"))
    result = StructType([*source.schema.fields[:2], StructField("n_tokens", LongType())])
    return source.mapInArrow(run, result).withColumnRenamed("doc", doc_id)
