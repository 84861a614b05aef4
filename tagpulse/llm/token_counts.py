"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Encoding a text in one piece takes memory and time beyond its size, so a huge text is
encoded chunk by chunk. Tokens near a chunk's ends depend on what was cut off. Each
chunk therefore starts before the end of the last one, and the two are spliced in the
overlap at a place where both have a token boundary that is proven stable: no piece of
the vocabulary holds the two characters around it side by side, so no token can ever
cross it, whatever stands further away. When an overlap has no such place, it is
doubled until it has one.
"""

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.llm.words import read_table, text_slices

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
MOST_TOKENS = 4096
_SPACE = "▁"


class PieceCounter:
    """Counts the tokens of a sentencepiece model, without begin and end tokens."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        in_bytes = [int(p[3:5], 16) if self.model.is_byte(i) else -1 for i, p in enumerate(pieces)]
        # A character spelled in bytes counts at its first byte.
        self.chars = np.array([len(p) if b < 0 else int(not 0x80 <= b < 0xC0) for p, b in zip(pieces, in_bytes)])
        self.joined = {p[i:i + 2].replace(_SPACE, " ") for p, b in zip(pieces, in_bytes) if b < 0 for i in range(len(p) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk_chars], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk_chars else self.count_long(t) for t in texts]

    def boundaries(self, text: str, start: int, end: int) -> np.ndarray | None:
        """Where the tokens of ``text[start:end]`` begin, as places in the text; None if that can't be told."""
        lengths = self.chars[self.model.encode(text[start:end])]
        ends = np.cumsum(lengths) + start - 1  # the model puts a space before each text
        return np.concatenate(([start], ends[:-1])) if len(ends) and ends[-1] == end else None

    def stable_place(self, text: str, begins: np.ndarray, start: int, end: int) -> int | None:
        """The last token boundary between ``start`` and ``end`` that no token can cross."""
        for place in begins[(begins > start) & (begins < end)][::-1]:
            if text[place - 1:place + 1].replace(_SPACE, " ") not in self.joined:
                return int(place)
        return None

    def count_long(self, text: str) -> int:
        total, counted, chunk_start = 0, 0, 0
        reach, overlap = self.chunk_chars, self.overlap_chars
        while True:
            end = min(len(text), counted + reach)
            begins = self.boundaries(text, chunk_start, end)
            if begins is None or counted and counted not in begins:
                return len(self.model.encode(text))  # the model rewrites texts, so places can't be compared
            if end == len(text):
                return total + int((begins >= counted).sum())
            place = self.stable_place(text, begins, max(counted, end - overlap), end)
            if place is None:
                reach, overlap = reach + overlap, 2 * overlap
                continue
            total += int(((begins >= counted) & (begins < place)).sum())
            counted, chunk_start = place, max(0, place - self.overlap_chars)
            reach, overlap = self.chunk_chars, self.overlap_chars


def count_tokens(docs: DataFrame, model_path: str, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it has more than ``most_tokens``.

    A null text counts as empty: 0 bytes, 0 tokens. The model file is read once and
    travels with the tasks, so executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches):
        counter = PieceCounter(model)
        for batch in batches:
            for start, end in text_slices(batch["text"].to_numpy()):
                part = batch.iloc[start:end]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_bytes": part["n_bytes"].array, "n_tokens": counter.counts(list(part["text"]))})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the 32,000-piece model in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
