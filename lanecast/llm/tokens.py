"""Token counts and token ids of whole texts, encoded in batches inside Arrow functions.

Most words of a corpus repeat, and most tokenizers never merge across white space. Texts are
therefore cut at white space, each distinct piece is encoded once per worker, and a text's
tokens are its pieces' tokens in order. A tokenizer that does carry white space into its
tokens fails the probe in `_cuts_at_space` and gets whole texts instead.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.llm.common import whole_text

SLICE_CHARS = 1 << 20
BATCH_CHARS = 1 << 20
#: Characters that may stand between pieces encoded as one text.
SEPARATORS = "§¶¤~|"
#: A worker knows at most about so many pieces of so many characters; those not met for long are forgotten.
KNOWN_PIECES = 1_000_000
KNOWN_CHARS = 32_000_000

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with one tokenizer file; `.json` and `.model` files are understood."""

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        self._limit = known_pieces
        self._known: dict[str, bytes] = {"": b""}
        self._known_chars = 0
        self._older: dict[str, bytes] = {}
        self.by_piece = self._cuts_at_space()
        self._separator, self._separator_id = self._find_separator() if self.by_piece else (None, None)

    def _cuts_at_space(self) -> bool:
        whole, *parts = self._encode(["Ab, c\n  de 1", "Ab,", "c", "de", "1"])
        return whole == [x for part in parts for x in part]

    def _find_separator(self) -> tuple[str | None, int | None]:
        """A character that is one token of its own, not one that unknown characters share; none if there is none."""
        found = self._encode(list(SEPARATORS))
        for character, ids in zip(SEPARATORS, found):
            if len(ids) == 1 and found.count(ids) == 1:
                return character, ids[0]
        return None, None

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids. One text with separators takes half the time of a text for each piece.

        If there are more separators among its ids than were put in, a piece has one too, and all are encoded singly.
        """
        if self._separator:
            ids = np.array(self._encode([f" {self._separator} ".join(pieces)])[0], "<u4")
            ends = np.flatnonzero(ids == self._separator_id)
            if len(ends) == len(pieces) - 1:
                encoded, ends = ids.tobytes(), (4 * ends).tolist()
                return [encoded[i:j] for i, j in zip([0, *(x + 4 for x in ends)], [*ends, len(encoded)])]
        return [array("I", x).tobytes() for x in self._encode(pieces)]

    def _learn(self, pieces: list[str]) -> None:
        """Take over pieces known for longer, and encode the rest in batches of about equal size.

        Those with a separator are encoded apart from the others.
        """
        if self._older:
            met = {x: self._older[x] for x in pieces if x in self._older}
            self._known.update(met)
            self._known_chars += sum(map(len, met))
            pieces = [x for x in pieces if x not in met]
        if self._separator:
            marked = [x for x in pieces if self._separator in x]
            if marked:
                self._known.update(zip(marked, (array("I", x).tobytes() for x in self._encode(marked))))
                self._known_chars += sum(map(len, marked))
                pieces = [x for x in pieces if self._separator not in x]
        start = size = 0
        for end, piece in enumerate(pieces, 1):
            size += len(piece)
            if size >= BATCH_CHARS or end == len(pieces):
                batch = pieces[start:end]
                self._known.update(zip(batch, self._encode_pieces(batch)))
                self._known_chars += size
                start, size = end, 0

    def _slices(self, text: str) -> Iterator[str]:
        """The text in parts of bounded size, each ending before a space."""
        start = 0
        while len(text) - start > SLICE_CHARS:
            end = text.find(" ", start + SLICE_CHARS)
            if end < 0:
                break
            yield text[start:end]
            start = end
        yield text[start:]

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if not self.by_piece:
            return np.array(self._encode([text])[0], "<u4").tobytes()
        out = []
        for part in self._slices(text):
            pieces = part.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            try:
                out.append(b"".join(map(self._known.__getitem__, pieces)))
            except KeyError:
                if 2 * len(self._known) > self._limit or 2 * self._known_chars > KNOWN_CHARS:
                    self._older, self._known, self._known_chars = self._known, {"": b""}, 0
                self._learn([x for x in dict.fromkeys(pieces) if x not in self._known])
                out.append(b"".join(map(self._known.__getitem__, pieces)))
        return b"".join(out)


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept for its later tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def token_counts(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the `keep` columns, `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    No begin, end or added special tokens. A null or empty text has 0 of both; repeated rows
    are counted row by row; an empty table gives an empty result. Only lengths leave Python.
    """
    rows = docs.select(*keep, whole_text(text).alias("__text"))
    schema = T.StructType(
        rows.schema.fields[:-1] + [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            n_tokens = [len(encoder.ids(x.as_py())) // 4 for x in texts]
            columns = batch.columns[:-1] + [pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(count, schema)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each text's token ids, closed by `end_id`, cut into pieces of at most `capacity`.

    Returns the id column, `piece` (from 0), `start` (ids of the document before the piece),
    `length` and `ids` (little-endian unsigned 32-bit numbers). Only documents longer than
    `capacity` are cut. A null or empty text is the end id alone.
    """
    rows = docs.select(F.col(doc_id), whole_text(text).alias("__text"))
    schema = T.StructType(
        [
            rows.schema.fields[0],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    closing = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows, pieces, ids = [], [], []
                for row, value in enumerate(part.column(1)):
                    encoded = encoder.ids(value.as_py()) + closing
                    for piece, at in enumerate(range(0, len(encoded), step)):
                        rows.append(row)
                        pieces.append(piece)
                        ids.append(encoded[at : at + step])
                number = np.array(pieces, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(number, pa.int32()),
                        pa.array(number * capacity, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(cut, schema)
