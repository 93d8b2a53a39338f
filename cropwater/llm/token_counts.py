"""Token counts of whole texts by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT_TOKENS = 2048
# Bytes of text that are encoded in one call.
BATCH_BYTES = 4_000_000
# Counts of pieces that a worker remembers; the memory is emptied when it is full.
MEMORY_PIECES = 500_000
TEXT_SPACE = re.compile(r"[ \n]+")
BEFORE_WORD = re.compile(r"(?<=[^\s]) (?=[^\W_])")


def load_encoder(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, without tokens that mark a text's ends."""
    if path.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceCounter:
    """Counts tokens of texts as the sum over pieces cut where no token can cross.

    A tokenizer that drops white space, or starts every word alike, encodes the
    words between spaces and line ends on their own.  One that joins a space to
    the next word is cut at single spaces between a non-space and a letter or
    digit; sentencepiece puts that space before a text itself.  Long texts are
    so never encoded whole, and a piece that comes again is not encoded again.
    """

    def __init__(self, path: str):
        self.encode = load_encoder(path)
        one, two, spaced = self.encode(["tree", "tree tree", " tree  tree\n\ntree "])
        self.by_words = two == 2 * one and spaced == 3 * one
        self.own_space = path.endswith(".model")
        self.known: dict[str, int] = {}

    def cut(self, text: str) -> list[str]:
        if self.by_words:
            return [piece for piece in TEXT_SPACE.split(text) if piece]
        if self.own_space:
            return BEFORE_WORD.split(text)
        bounds = [0, *(m.start() for m in BEFORE_WORD.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of texts, their unknown pieces encoded in one batch."""
        cut = [self.cut(text) for text in texts]
        if len(self.known) > MEMORY_PIECES:
            self.known.clear()
        fresh = list(set().union(*cut).difference(self.known))
        self.known.update(zip(fresh, self.encode(fresh)))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


def batches_by_bytes(texts: pd.Series) -> Iterator[list[str]]:
    batch, held = [], 0
    for text in texts:
        batch.append(text or "")
        held += len(batch[-1])
        if held >= BATCH_BYTES:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT_TOKENS) -> DataFrame:
    """Length of every whole text in bytes and tokens.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, present at the same place on every
    executor.  Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens), a row for every row of
    ``docs``.  A null text counts as empty and has no tokens.
    """

    @F.pandas_udf("long")
    def tokens(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer_path)
        for texts in columns:
            yield pd.Series([n for batch in batches_by_bytes(texts) for n in counter.count(batch)], dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
