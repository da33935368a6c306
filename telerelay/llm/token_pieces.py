"""Token sequences of documents, cut to a largest size."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from telerelay.llm.ragged import offsets_of, text_slices
from telerelay.llm.tokenize import SLICE_BYTES, load_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, separator: int) -> DataFrame:
    """Each document's token ids, then ``separator``, in pieces of at most ``size``.

    ``docs`` has ``doc_id`` and ``text``.  A null text counts as empty and
    gives one piece with the separator alone.  ``ids_crc32`` is the CRC-32 of
    the piece's ids as little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, counts = shared.value.encode(pc.fill_null(part.column("text"), ""))
                ends = offsets_of(counts)[1:]
                data = np.insert(ids, ends, separator).astype("<u4").tobytes()
                lengths = counts + 1
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(size, lengths[row] - start)
                first = (offsets_of(lengths)[:-1][row] + start) * 4
                crc = [zlib.crc32(data[a:b]) for a, b in zip(first.tolist(), (first + length * 4).tolist())]
                doc_id = part.column("doc_id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)
