"""Tokenised documents as flat binary files that training jobs can map into memory.

A folder holds numbered parts.  Each part is three files of plain little-endian
numbers: ``.bin`` has the token ids, one after the other, as unsigned 16-bit
integers (32-bit if the vocabulary needs them), ``.idx`` the unsigned 64-bit
offset at which each document's ids begin, and the end of the last, and ``.doc``
the signed 64-bit document ids.  Offsets count from the start of the part; the part's
base, the number of ids in all parts before it, turns them into places in the
whole corpus.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache, partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.hashing import slices
from bidscope.session import fresh_dir
from bidscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END = 2
CACHED_WORDS = 500_000
PART_BYTES = 32 << 20
PARTS = "part long, name string, n_documents long, n_tokens long, width long"
WORD_END = "</w>"
LINE_WORDS = 200
LEARNED_WORDS = 20_000
ENCODED_BYTES = 2 << 20


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that never joins characters across white space.

    Each different word is encoded once and remembered, up to ``CACHED_WORDS``
    of them.  Closing punctuation is a piece of its own after letters.  What is remembered
    lies in a few flat arrays, which take a fraction of the memory of a dict of strings.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        """Start over with the empty piece, which has no ids."""
        self.known = pa.array([""])
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        new = pieces.filter(pc.is_null(pc.index_in(pieces, value_set=self.known)))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.forget()
            new = pieces.filter(pc.not_equal(pieces, ""))
        found = []
        for at in range(0, len(new), LEARNED_WORDS):
            part = new[at : at + LEARNED_WORDS].to_pylist()
            joined, rest = self._joined([p for p in part if p.isalpha()])
            found += joined
            rest += [p for p in part if not p.isalpha()]
            if rest:
                alone = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
                word = np.array(alone.word_ids, np.int64)
                found.append((rest, np.array(alone.ids, np.uint32), np.searchsorted(word, np.arange(1, len(rest) + 1))))
        if found:
            self._remember(found)

    def _joined(self, words: list[str]) -> tuple[list, list[str]]:
        """Encode words of letters as lines of text, which is much faster, and cut them at the tokens that close a word.

        Every word has at least one such token.  If a line has more of them than words, some
        word is not in one piece: the words of such lines are returned apart.
        """
        parts = [words[at : at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        lines = self.tokenizer.encode_batch_fast([" ".join(part) for part in parts], add_special_tokens=False)
        found, left = [], []
        for part, line in zip(parts, lines, strict=True):
            ids = np.array(line.ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(part):
                found.append((part, ids, ends))
            else:
                left += part
        return found, left

    def _remember(self, found: list) -> None:
        """Add ``(pieces, ids, ends)``, where ``ends`` has the end of each piece's ids."""
        starts = len(self.ids) + np.cumsum([0, *(len(ids) for _, ids, _ in found)])
        self.known = pa.concat_arrays([self.known, *(pa.array(pieces, pa.string()) for pieces, _, _ in found)])
        self.bounds = np.concatenate([self.bounds, *(start + ends for start, (_, _, ends) in zip(starts, found, strict=False))])
        self.ids = np.concatenate([self.ids, *(ids for _, ids, _ in found)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and how many each text has; a null text has none."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        stems = [s if (s := w.rstrip(punctuation)).isalpha() else w for w in words]
        tails = [w[len(s) :] for w, s in zip(words, stems, strict=True)]
        pieces = pa.array([p for pair in zip(stems, tails, strict=True) for p in pair], pa.string()).dictionary_encode()
        self._learn(pieces.dictionary)
        piece = pc.index_in(pieces.dictionary, value_set=self.known).to_numpy()[pieces.indices.to_numpy()]
        flat, sizes = _runs(self.ids, self.bounds[piece], self.bounds[piece + 1])
        ends = np.append(0, np.cumsum(sizes)[1::2])
        word = coded.indices.to_numpy()
        tokens, lengths = _runs(flat, ends[word], ends[word + 1])
        before = np.append(0, np.cumsum(lengths))
        bounds = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
        return tokens, np.diff(before[bounds])


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:end]`` of every pair of bounds, one after the other, and the length of each."""
    lengths = ends - starts
    places = np.repeat((ends - np.cumsum(lengths)).astype(np.int32), lengths)
    places += np.arange(len(places), dtype=np.int32)
    return values[places], lengths


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker.  It starts no threads: tasks keep all cores busy."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def _write(batches, folder: str, tokenizer: str, end: int):
    """Write this partition's part.  Each attempt writes files of its own, so retries never collide."""
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid.uuid4().hex}"
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    coder = _tokenizer(tokenizer)
    kind = np.dtype("<u4" if coder.wide else "<u2")
    n_tokens, n_documents = 0, 0
    with (store.open_output_stream(f"{base}/{name}.bin") as ids, store.open_output_stream(f"{base}/{name}.idx") as offsets,
          store.open_output_stream(f"{base}/{name}.doc") as documents):
        offsets.write(np.zeros(1, "<u8").tobytes())
        for batch in slices(batches, limit=ENCODED_BYTES):
            tokens, counts = coder.encode(batch["text"])
            ends = np.cumsum(counts)
            ids.write(np.insert(tokens, ends, end).astype(kind).tobytes())
            offsets.write((n_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8").tobytes())
            documents.write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
            n_tokens += len(tokens) + len(ends)
            n_documents += len(ends)
    coder.forget()  # the worker lives on, and other stages need its memory
    pa.default_memory_pool().release_unused()
    yield pa.RecordBatch.from_pydict(
        {"part": [part], "name": [name], "n_documents": [n_documents], "n_tokens": [n_tokens], "width": [kind.itemsize]}
    )


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Write the documents' token ids to ``folder`` in ascending ``doc_id`` order and return its parts.

    ``folder`` is a URI or path that every executor can write to.  ``end``
    closes each document.  A null or blank text has only that id.  Rows with a
    null ``doc_id`` have no place in the order and are left out; repeated ids
    are all written, by text.  The result has a row per part with ``base``, the
    number of ids before it, and is stored in the folder as ``parts``; files that it does
    not name come from attempts that were repeated.
    """
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    rows = documents.select("doc_id", "text").where("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    written = (
        rows.repartitionByRange(size // PART_BYTES + 8, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end=end), PARTS)
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).withColumn("folder", F.lit(folder))
    parts.write.parquet(f"{folder}/parts")
    return documents.sparkSession.read.parquet(f"{folder}/parts")


class TokenPart:
    """One part, mapped into memory where its store allows it."""

    def __init__(self, folder: str, name: str, width: int = 2):
        store, base = fs.FileSystem.from_uri(folder)

        def numbers(suffix: str, kind: str) -> np.ndarray:
            path = f"{base}/{name}.{suffix}"
            if store.type_name == "local":
                return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
            with store.open_input_file(path) as file:
                return np.frombuffer(file.read(), kind)

        self.ids, self.offsets, self.documents = numbers("bin", f"<u{width}"), numbers("idx", "<u8"), numbers("doc", "<i8")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[int(self.offsets[i]) : int(self.offsets[i + 1])]


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            part = TokenPart(row["folder"], row["name"], row["width"])
            for at in range(0, len(part), 2000):
                some = range(at, min(at + 2000, len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.documents[some.start : some.stop]), pa.array(part.offsets[some.start : some.stop].astype(np.int64) + row["base"]),
                     pa.array([part[i].astype("<u4").tobytes() for i in some], pa.binary())],
                    ["doc_id", "start", "ids"],
                )


def read_tokens(parts: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` from the files: ``ids`` as little-endian unsigned 32-bit integers, end id included."""
    n = max(1, parts.count())
    return parts.repartition(n, "part").mapInArrow(_read, "doc_id long, start long, ids binary")


def token_index(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the documents as token files and read back each one's place, length and checksum."""
    return read_tokens(write_tokens(documents, folder, tokenizer)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table as token files under the session's shared folder, read back."""
    return token_index(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "tokens"), default_tokenizer())
