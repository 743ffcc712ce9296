"""Store a tokenized corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

The output folder contains three files for each part of the array:

- `NAME.ids`: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise
- `NAME.boundaries`: the start offset of each document in that file, followed by the end offset of the last one
- `NAME.doc_ids`: document ids relative to the first id; documents with a null id come first and are only counted

`manifest.json` lists the parts in order and is written last. It excludes files from failed or duplicate task attempts.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from opsframe.llm.arrays import BLOCK_BYTES, lengths_to_offsets, run_starts, unpack
from opsframe.llm.elias_fano import EliasFano
from opsframe.llm.frames import select_id_and_text
from opsframe.llm.tokenizing import TOKEN_ID_DTYPE, TextTokenizer, build_encoded_batch
from opsframe.llm.workers import atomic_write, map_arrays, open_file, save_arrays
from opsframe.sinks.files import Folder

PART_TOKENS = 2**27

_MANIFEST = "manifest.json"
_PART_SCHEMA = "name string, documents long, without_id long, first_doc_id long, tokens long, start long"


@dataclass(frozen=True)
class Part:
    """Metadata for one token id file. `start` is the total number of tokens in all preceding parts."""

    name: str
    documents: int
    without_id: int
    first_doc_id: int
    tokens: int
    start: int = 0


class TokenFiles:
    """Reader for a folder committed by `write_token_files`."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest = folder.read_json(_MANIFEST)
        self._spark = spark
        self._files = _PartFiles(folder.uri, manifest["id_type"])
        self.parts = [Part(**part) for part in manifest["parts"]]
        self._documents_before = [0, *accumulate(part.documents for part in self.parts)]

    def __len__(self) -> int:
        return self._documents_before[-1]

    def __getitem__(self, position: int) -> np.ndarray:
        """Return a document's token ids using two Elias-Fano selects and one read, without running a Spark job."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        part_index = bisect_right(self._documents_before, position) - 1
        doc_index = position - self._documents_before[part_index]
        return unpack(
            next(self._files.read(self.parts[part_index], doc_index, doc_index + 1))[
                "ids"
            ],
            TOKEN_ID_DTYPE,
        )[0]

    def read(self) -> DataFrame:
        """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
        files = self._files

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (Part(**row) for batch in batches for row in batch.to_pylist()):
                yield from files.read(part, 0, part.documents)

        parts = self._spark.createDataFrame(
            [asdict(part) for part in self.parts], _PART_SCHEMA
        )
        repartitioned = parts.repartition(max(1, len(self.parts)))
        return repartitioned.mapInArrow(
            read_parts, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_files(
    docs: DataFrame, tokenizer: TextTokenizer, path: str, part_tokens: int = PART_TOKENS
) -> TokenFiles:
    """Tokenize the documents and write them to a shared folder in ascending `doc_id` order, using one shuffle.

    Null ids sort first. Rows that share an id are all written, ordered by text hash. Null text is treated as empty,
    and other columns are ignored. Each task streams its range partition into parts of about `part_tokens` tokens,
    without splitting documents. Raises `FileExistsError` if the folder already contains a committed corpus.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{path} already holds token files")
    files = _PartFiles(folder.uri, "<u2" if tokenizer.largest_id < 2**16 else "<u4")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = tokenizer.encode_batches(batches)
        for first_batch in encoded_batches:
            yield pa.RecordBatch.from_pylist(
                [
                    asdict(
                        files.write(chain([first_batch], encoded_batches), part_tokens)
                    )
                ]
            )

    part_rows = (
        select_id_and_text(docs)
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(write_parts, _PART_SCHEMA)
        .collect()
    )
    starts = accumulate((row.tokens for row in part_rows), initial=0)
    parts = [
        asdict(replace(Part(*row), start=start))
        for row, start in zip(part_rows, starts)
    ]
    folder.publish_json(_MANIFEST, {"id_type": files.id_type, "parts": parts})
    return TokenFiles(docs.sparkSession, path)


@dataclass(frozen=True)
class _PartFiles:
    """Reads and writes the files of a single part within a task."""

    path: str
    id_type: str

    def write(
        self, encoded_batches: Iterator[pa.RecordBatch], part_tokens: int
    ) -> Part:
        """Write batches to a new part until it reaches `part_tokens` tokens or the input is exhausted."""
        name = f"part-{uuid.uuid4().hex}"
        metadata_batches = []
        n_tokens = 0
        with atomic_write(f"{self.path}/{name}.ids") as stream:
            for batch in encoded_batches:
                ids, _ = unpack(batch["ids"], TOKEN_ID_DTYPE)
                stream.write(ids.astype(self.id_type))
                metadata_batches.append(batch.drop_columns("ids"))
                if (n_tokens := n_tokens + len(ids)) >= part_tokens:
                    break
        metadata = pa.concat_batches(metadata_batches)
        doc_ids = metadata["doc_id"].drop_null().to_numpy()
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        sequences = {
            "boundaries": lengths_to_offsets(metadata["n_tokens"].to_numpy()),
            "doc_ids": doc_ids - first_doc_id,
        }
        for extension, values in sequences.items():
            save_arrays(
                f"{self.path}/{name}.{extension}", vars(EliasFano.encode(values))
            )
        return Part(
            name,
            metadata.num_rows,
            metadata["doc_id"].null_count,
            first_doc_id,
            n_tokens,
        )

    def read(self, part: Part, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of the part's documents from index `start` up to but excluding `stop`."""
        path = f"{self.path}/{part.name}"
        id_bytes = np.dtype(self.id_type).itemsize
        offsets = (
            EliasFano(**map_arrays(f"{path}.boundaries"))
            .values(start, stop + 1)
            .view(np.int64)
        )
        id_range = max(0, start - part.without_id), stop - part.without_id
        non_null_ids = (
            EliasFano(**map_arrays(f"{path}.doc_ids")).values(*id_range).view(np.int64)
            + part.first_doc_id
        )
        doc_ids = pa.concat_arrays(
            [
                pa.nulls(stop - start - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )
        batch_boundaries = [
            *run_starts(offsets[:-1] * id_bytes // BLOCK_BYTES).tolist(),
            stop - start,
        ]
        with open_file(f"{path}.ids") as file:
            if file.size() != part.tokens * id_bytes:
                raise ValueError(
                    f"{path}.ids does not hold the {part.tokens} ids that the manifest lists"
                )
            for batch_start, batch_stop in zip(batch_boundaries, batch_boundaries[1:]):
                doc_offsets = offsets[batch_start : batch_stop + 1]
                content = file.read_at(
                    (doc_offsets[-1] - doc_offsets[0]) * id_bytes,
                    doc_offsets[0] * id_bytes,
                )
                ids = np.frombuffer(content, self.id_type).astype(TOKEN_ID_DTYPE)
                batch = build_encoded_batch(
                    doc_ids[batch_start:batch_stop], ids, doc_offsets - doc_offsets[0]
                )
                yield batch.add_column(
                    1, "start", pa.array(part.start + doc_offsets[:-1])
                )
