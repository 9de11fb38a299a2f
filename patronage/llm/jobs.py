"""Jobs that run each corpus operator on a directory of Parquet tables and return per-row reports."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import frames, mixing, warc
from patronage.llm.jaccard_join import JaccardJoin
from patronage.llm.language import LanguageModel
from patronage.llm.packing import pack_documents
from patronage.llm.pieces import SentencePieceTokenizer
from patronage.llm.quality import fit_bands, evaluate_quality
from patronage.llm.repeats import remove_repeats
from patronage.llm.secret_scan import find_secrets
from patronage.llm.sharding import assign_shards
from patronage.llm.top_k import search_top_k
from patronage.llm.vector_codes import ProductQuantizer
from patronage.llm.vectors import quantize_vector
from patronage.llm.whitening import WhiteningModel
from patronage.operators.lookup import Lookup
from patronage.workspace import output_folder, checkpoint_compact

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    with frames.small_batches(spark):
        return JaccardJoin(
            _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
        ).components()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda s: s.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's payload metadata."""
    archive_dir = output_folder(spark, output_dir, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long").alias("size")
    header_cols = "record_id", "record_type", "page_id", "payload_digest", "refers_to"
    records_df = checkpoint_compact(
        warc.read_warc(spark, archive_dir, *header_cols, size, "n_segments", "problem")
    )
    originals_df = records_df.selectExpr(
        "record_id AS refers_to", "struct(page_id, size) AS original"
    )
    originals_df = originals_df.join(
        records_df.select("refers_to").distinct(), "refers_to", "semi"
    )
    return (
        Lookup(originals_df, "refers_to")
        .join(records_df, "left")
        .selectExpr(
            "page_id",
            "if(record_type = 'revisit', original.size, size) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "record_type",
            "original.page_id AS refers_to",
            "n_segments",
            "problem",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result.

    The compression ratio thresholds are first fitted on the full corpus.
    """
    docs_df = _read_documents(spark, data_dir)
    with frames.small_batches(spark):
        return checkpoint_compact(
            evaluate_quality(docs_df, fit_bands(docs_df)).drop("text")
        )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes; report per-document counts and a digest of the rest."""
    with frames.small_batches(spark):
        report_df = remove_repeats(
            _read_documents(spark, data_dir), min_length=100
        ).selectExpr(
            "doc_id",
            "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
            "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
            "bigint(size(removed_spans)) AS n_spans",
            "sha2(kept_bytes, 256) AS kept_sha256",
        )
        return checkpoint_compact(report_df)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, colocating identical texts."""
    text = frames.utf8_bytes()
    docs_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        frames.fingerprint(text).alias("text_id"),
    )
    sharded_df = assign_shards(
        docs_df, docs_df.size, docs_df.text_id, docs_df.doc_id, n_shards=n_shards
    )
    return sharded_df.drop("text_id").withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    derived_cols = {"size": mixing.word_count(), "key": mixing.document_key()}
    docs_df = checkpoint_compact(
        _read_documents(spark, data_dir, "source")
        .withColumns(derived_cols)
        .drop("text")
    )
    weights = mixing.assign_round_robin_weights(docs_df, SOURCE_WEIGHTS)
    plan_df = mixing.plan_mix(docs_df, weights, docs_df.size, docs_df.key)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = LanguageModel.fit(
        _read_documents(spark, data_dir, "lang").filter(fold != 0)
    )
    predictions_df = model.predict(_read_documents(spark, data_dir))
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""

    def add_checksum(piece: Column) -> Column:
        ids = F.substring("ids", 4 * piece.offset + 1, 4 * piece.length)
        return piece.withField("ids_crc32", F.crc32(ids))

    with frames.small_batches(spark):
        sequences_df = pack_documents(_read_documents(spark, data_dir))
    return sequences_df.select(
        "sequence_id", F.inline(F.transform("pieces", add_checksum))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each id divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search_top_k(embeddings_df.filter("vec_id % 100 = 0"), embeddings_df, k=10)


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, after quantizing with a large offset.

    `deviation` is the squared distance from the mean of the `n` distinct vectors, times `n`
    squared. It is exact, or null on 64-bit overflow.
    """
    vector = quantize_vector("embedding", 64, shift=1_000_000).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    model = WhiteningModel.fit(vectors_df, "vector", n_components=16)
    n, origin = model.n_vectors, model.origin
    sums = F.lit(
        [
            n * int(base) + int(offset_sum)
            for base, offset_sum in zip(origin, model.offset_sums)
        ]
    )
    scaled_diffs = F.zip_with(
        "vector", sums.cast("array<long>"), lambda x, s: F.zeroifnull(x) * n - s
    )
    deviation = F.aggregate(
        scaled_diffs, F.expr("0L"), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    whitened_df = model.transform(vectors_df, "vector").withColumn(
        "deviation", deviation
    )
    # A non-outer explode would add a filter on the array's size, computing the array twice.
    exploded_df = whitened_df.select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    )
    return exploded_df.filter("pos IS NOT NULL").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenizer = SentencePieceTokenizer(spark)
    return tokenizer.decode(
        tokenizer.encode(_read_documents(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte PQ code and squared error, plus its label's total error."""
    vector = quantize_vector("embedding", 256).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", vector
    )
    model = ProductQuantizer.fit(vectors_df, n_parts=16, n_entries=64, n_rounds=2)
    encoded_df = checkpoint_compact(model.encode(vectors_df).drop("vector"))
    label_errors_df = encoded_df.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    codebooks_csv = ",".join(map(str, model.codebooks.ravel()))
    return (
        Lookup(label_errors_df, "label", null_safe=True)
        .join(encoded_df)
        .select(
            "vec_id",
            F.lower(F.hex("code")).alias("code"),
            "error",
            "label_error",
            F.lit(sha256(codebooks_csv.encode()).hexdigest()).alias("codebooks_sha256"),
        )
    )
