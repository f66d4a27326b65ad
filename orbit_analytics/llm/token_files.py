"""Token-id files: flat unsigned integers plus 64-bit document offsets.

Each file set holds one range of documents in ascending ``doc_id`` order:
``.ids`` (the token ids of all its documents, end to end, in the narrowest
unsigned type that holds the vocabulary), ``.offsets`` (one signed 64-bit
start per document and the end of the last) and ``.docs`` (the 64-bit document
ids).  All are little-endian and are read through a memory map where the file
system is local, by ranges elsewhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.encoding import encoder
from orbit_analytics.llm.folders import open_folder

#: Stands for a null document id in ``.docs``.
NO_ID = -(2**63)
MANIFEST = "part long, file string, id_bytes int, documents long, ids long"
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Documents whose offsets are read at a time.
BLOCK = 4096


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` with ``tokenizer`` and write it under ``folder``; return the list of files.

    Each document ends with ``end_id``.  Null texts count as empty and give a
    document of that id alone; null document ids come first; documents with
    equal ids stand in the order of their texts; other columns are ignored.
    An empty table gives no files.  A task that runs again writes files of new
    names, and the list names those of the run that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        name, end = f"{part:06d}-{uuid.uuid4().hex}", np.array([end_id], encode.dtype).tobytes()
        documents, position, files = 0, 0, None
        for batch in text_slices(batches, 1):
            if files is None:
                files = [fs.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                files[1].write(np.array([0], "<i8").tobytes())
            texts = [text + end for text in encode.encode(batch.column(1).to_pylist())]
            ends = position + np.cumsum([len(t) // encode.dtype.itemsize for t in texts], dtype="<i8")
            files[0].write(b"".join(texts))
            files[1].write(ends.tobytes())
            files[2].write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            documents, position = documents + len(texts), int(ends[-1])
        encode.forget()
        if files:
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pydict({
                "part": [part], "file": [name], "id_bytes": pa.array([encode.dtype.itemsize], pa.int32()),
                "documents": [documents], "ids": [position]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(tidy(write), MANIFEST).checkpoint()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the documents of the listed ``files``: id, start in the whole corpus, length and CRC-32.

    A file's first start is the number of ids in all files before it, a prefix
    sum over the list of files.  The CRC covers the ids as little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (fs.open_input_file(f"{path}/{row['file']}.{kind}") for kind in ("ids", "offsets", "docs"))
            width = row["id_bytes"]
            for first in range(0, row["documents"], BLOCK):
                count = min(BLOCK, row["documents"] - first)
                bounds = np.frombuffer(offsets.read_at(8 * (count + 1), 8 * first), "<i8")
                own = np.frombuffer(docs.read_at(8 * count, 8 * first), "<i8")
                sums = []
                for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                    ids.seek(start * width)
                    values = np.frombuffer(ids.read_buffer((end - start) * width), f"<u{width}")
                    sums.append(zlib.crc32(values.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(own, mask=own == NO_ID), "start": bounds[:-1] + row["base"],
                    "n_tokens": np.diff(bounds), "ids_crc32": pa.array(sums, pa.int64())})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInArrow(tidy(read), SPANS)
