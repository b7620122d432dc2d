"""Token counts of whole texts, also of huge ones, from a byte-pair tokenizer that reads across white space.

A huge text is encoded in overlapping pieces.  Where two neighbouring pieces
hold the same token at the same place, they are spliced there.  The result is
exactly the encoding of the whole text: the tokenizer always joins the best
pair of neighbours, the first of equal ones.  The first pair joined across either
end of the shared token would also have been the best one within one of the two
pieces, but neither joined it.  What lies beyond the token therefore has no influence.
Pieces without a shared token overlap more, up to the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices
from bidscope.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
PIECE, OVERLAP = 1 << 15, 1 << 8
TOKEN_LIMIT = 4096


class PieceTokenizer:
    """Counts tokens with a sentencepiece model of byte pairs that leaves texts as they are."""

    def __init__(self, path: str, piece: int = PIECE, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError(f"{path} does not join byte pairs of unchanged texts, so its pieces cannot be spliced")
        self.whole = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.lead = int(rules.add_dummy_prefix)
        rules.add_dummy_prefix = False
        self.inner = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.piece, self.overlap = piece, overlap
        kinds = model.SentencePiece
        # Characters per token.  A character outside the vocabulary is one token per byte; its first byte counts.
        self.widths = np.array([
            len(p.piece) if p.type != kinds.BYTE else int(not 0x80 <= int(p.piece[3:5], 16) < 0xC0) for p in model.pieces])
        self.shareable = np.array([p.type == kinds.NORMAL for p in model.pieces])

    def _encoded(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``text[begin:end]`` and where in the text each one starts."""
        ids = np.array((self.inner if begin else self.whole).encode(text[begin:end]), np.int64)
        ends = np.cumsum(self.widths[ids])
        return ids, begin + ends - self.widths[ids] - (0 if begin else self.lead)

    def _marks(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One number per token and place, negative for tokens that cannot be shared."""
        return np.where(self.shareable[ids], starts * len(self.widths) + ids, -1)

    def count(self, text: str) -> int:
        """How many tokens the whole text has."""
        end = min(self.piece, len(text))
        ids, starts = self._encoded(text, 0, end)
        settled = 0
        while end < len(text):
            reach, until = self.overlap, min(end + self.piece, len(text))
            while True:
                at = max(0, int(np.searchsorted(starts, end - reach)))
                begin = max(0, int(starts[at])) if at < len(starts) else end
                new_ids, new_starts = self._encoded(text, begin, until)
                marks = self._marks(new_ids, new_starts)
                _, old, new = np.intersect1d(self._marks(ids[at:], starts[at:]), marks[marks >= 0], return_indices=True)
                if len(old):
                    break
                if at == 0:
                    return len(self.whole.encode(text))
                reach *= 4
            settled += at + int(old[0])
            first = int(np.flatnonzero(marks >= 0)[new[0]])
            ids, starts, end = new_ids[first:], new_starts[first:], until
        return settled + len(ids)

    def counts(self, texts: list[str]) -> list[int]:
        """How many tokens each text has.  Short texts are encoded together."""
        short = iter(self.whole.encode([t for t in texts if len(t) <= self.piece], num_threads=1))
        return [len(next(short)) if len(t) <= self.piece else self.count(t) for t in texts]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return PieceTokenizer(path)


def _count(batches, tokenizer: str):
    for batch in slices(batches, limit=1 << 20):
        counts = _tokenizer(tokenizer).counts(batch["text"].fill_null("").to_pylist())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def token_counts(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row, repeated ones included.

    A null text counts as an empty one, with no bytes and no tokens.  Columns other than ``doc_id``
    and ``text`` are ignored.  ``tokenizer`` is a model file that every executor can read.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = documents.select("doc_id", "text", size.alias("n_bytes")).mapInArrow(
        partial(_count, tokenizer=tokenizer), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context of a model."""
    return token_counts(read_table(spark, tables_dir, "documents"), default_tokenizer())
