"""Pack documents into training sequences using bounded-space online bin packing.

Each partition tokenizes its documents and keeps a fixed number of bins open. A document goes into
the best-fit bin; if none has room, the fullest is emitted. The remaining open bins are merged at
the end, leaving at most one underfilled bin per partition. Only those are shuffled, and they are
then merged in the same way.
"""

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm import frames
from patronage.llm.kernels import open_windows
from patronage.llm.kernels.memory import Batches, releasing_memory
from patronage.llm.kernels.tokens import Encoder
from patronage.workspace import checkpoint_with_metrics

# Each merge task handles the leftover sequences of about this many upstream tasks.
FAN_IN = 1024


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 2048,
    eos_id: int = 1,
    n_open: int = 128,
    max_padding: int = 32,
) -> DataFrame:
    """Pack each document's ids and `eos_id` exactly once into sequences of at most `length` tokens.

    Each row has a unique `sequence_id`, `n_tokens`, the unpadded `ids` as little-endian unsigned
    32-bit integers, and its `pieces`: `doc_id`, `doc_tokens`, `start` in the document, `length`,
    and `offset` in the sequence. A document is split if it exceeds the sequence length, or to fill
    a bin that would need over `max_padding` padding tokens. At most one sequence can need more.

    A null or empty text produces only `eos_id`, and long texts span multiple sequences. Every row
    is packed, including duplicates and rows with a null id. Empty input gives empty output. Other
    columns are ignored.
    """
    if min(length, n_open) < 1 or max_padding < 0:
        raise ValueError(
            "length and n_open must be positive, and max_padding not negative"
        )
    definition = Path(tokenizer_path or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    encoder = frames.broadcast_by_value(docs.sparkSession, Encoder(definition))
    packer = open_windows.SequencePacker(length, n_open, max_padding)
    schema = from_arrow_schema(open_windows.SEQUENCE_SCHEMA)

    @releasing_memory
    def pack(batches: Batches) -> Batches:
        return packer.sequences(
            open_windows.iter_document_pieces(encoder.value, eos_id, batches)
        )

    @releasing_memory
    def merge(batches: Batches) -> Batches:
        return packer.sequences(open_windows.iter_sequence_pieces(batches))

    packed = docs.select("doc_id", frames.utf8_bytes().alias("content")).mapInArrow(
        pack, schema
    )
    finished = []
    while True:
        # Packing depends on row order, so checkpoint the result before reading it twice.
        packed, metrics = checkpoint_with_metrics(packed, n_left=F.count_if("leftover"))
        if metrics["n_left"] <= 1:
            break
        finished.append(packed.where("NOT leftover"))
        leftovers = packed.where("leftover").repartition(
            -(-metrics["n_left"] // FAN_IN)
        )
        packed = leftovers.sortWithinPartitions("pieces").mapInArrow(merge, schema)
    sequences = reduce(DataFrame.union, [*finished, packed]).drop("leftover")
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
