"""Build packed training sequences from raw documents.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage writes Parquet that the next stage reads. Empty input produces empty output.
Every stage except the last passes extra columns through, regardless of their names and values.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import build_session
from patronage.llm import frames, mixing
from patronage.llm.jaccard_join import JaccardJoin
from patronage.llm.jobs import SOURCE_WEIGHTS, read_table
from patronage.llm.language import LanguageModel
from patronage.llm.packing import get_default_tokenizer_path, pack_documents
from patronage.llm.secret_scan import redact_secrets
from patronage.sources import provenance
from patronage.sources.tables import load_or_build
from patronage.workspace import output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped; a null `lang` only excludes a row from
    training. Long texts are not truncated, ties resolve to the first language, and duplicate rows
    get the same result.
    As the first stage, this also configures the session for all stages; `run` restores it on exit.
    """
    frames.limit_arrow_batch_size(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates.

    The smallest id is kept, and identical rows are deduplicated. Long texts are compared in full.
    Null texts and texts with no words never match another document.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).deduplicated()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random keys, and recompute `n_chars` for modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full. Overlapping or tied spans are merged into one mask.
    """
    redacted_df = redact_secrets(frames.wrap_row(docs, text=F.col("text")))
    n_chars = F.expr("if(text != row.text, length(text), row.n_chars)")
    return frames.replace_fields(redacted_df, text=F.col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, spacing out copies of a document.

    A null source is treated as a separate source, and a null text counts as zero words. Texts are
    never truncated, and duplicate rows are sampled equally often.
    """
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, each with its document ids.

    A null or empty text produces only the end token, and a long text spans several sequences.
    Every row is packed, including duplicates and rows with a null id.
    """
    return pack_documents(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the training sequences.

    Each stage is written under `output_dir`, or under `spark.checkpoint.dir` by default.
    A rerun in the same location skips completed stages, unless the documents or settings changed.
    """
    base_dir = output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    source_fingerprint = provenance.fingerprint_files(
        spark, [f"{sf_dir}/documents.parquet"]
    )
    fingerprint = provenance.fingerprint(
        source_fingerprint, SOURCE_WEIGHTS, get_default_tokenizer_path()
    )
    with frames.small_batches(spark):
        for name, stage in STAGES:
            fingerprint = provenance.fingerprint(fingerprint, name)
            build_stage = partial(stage, spark, docs, sf_dir)
            docs = load_or_build(spark, f"{base_dir}/{name}", build_stage, fingerprint)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the stages' results")
    run(build_session(), **vars(parser.parse_args()))
