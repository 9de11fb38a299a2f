"""SentencePiece encoding and decoding for BPE models.

Adjacent symbols are merged using a priority queue ordered by piece score. Encoding and decoding
each take one pass over Arrow batches, without a shuffle. Each batch is validated against the
sentencepiece library, and any mismatch fails the job to keep tokenization consistent with the
downstream model.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patronage.llm import frames
from patronage.llm.kernels.piece_codec import SentencePieceCodec
from patronage.llm.kernels.piece_vocabulary import Vocabulary


def get_default_model_path() -> str:
    """Return the path of the SentencePiece model file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class SentencePieceTokenizer:
    """A tokenizer whose model file is read on the driver and broadcast to the executors.

    The merges of every distinct word are validated against the sentencepiece library. The full ids
    or decoded text are also validated for one in `check_every` texts, and at least once per batch.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | None = None, check_every: int = 16
    ):
        if check_every < 1:
            raise ValueError("check_every must be positive")
        model = Path(model_path or get_default_model_path()).read_bytes()
        self.vocabulary = Vocabulary.parse(model)
        self._codec = frames.broadcast_by_value(
            spark, SentencePieceCodec(model, check_every)
        )

    def encode(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add or replace the `ids` column with each text's token ids, without BOS or EOS tokens.

        A null or empty text has no ids, and texts are never truncated. If pairs have equal scores,
        the leftmost is merged first. The ids depend only on the text, so duplicate rows get the
        same ids. Empty input gives empty output.
        """
        codec = self._codec
        content = frames.utf8_bytes(column)
        ids = frames.apply_arrow_kernel(
            lambda texts: codec.value.encode(texts), "array<int>", content
        )
        return docs.withColumn("ids", ids)

    def decode(self, df: DataFrame, column: str = "ids") -> DataFrame:
        """Add or replace the `decoded` column with the text of each array of token ids.

        A null array is treated as empty, and null or control ids are skipped. Each invalid UTF-8
        byte becomes U+FFFD. An out-of-vocabulary id fails the job.
        """
        codec = self._codec
        text = frames.apply_arrow_kernel(
            lambda ids: codec.value.decode(ids), "string", column
        )
        return df.withColumn("decoded", text)
